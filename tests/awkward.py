"""Small test tables covering edge cases, nulls, duplicates and orphaned foreign keys.

All data is synthetic, including the corrupt lines.
"""

import math
import random

from atalaya.sources.schemas import HEALTH_FEATURES, TABLES
from tests.rows import (
    answer,
    at,
    make_stock_movement,
    make_question,
    reading,
    make_article,
    trip,
    user,
)

POSTS = [
    make_question(
        1,
        1,
        "<python><java><python>",
        accepted_answer_id=11,
        score=21,
        answer_count=3,
        view_count=1001,
    ),
    make_question(
        2,
        2,
        "<Java><python><c#>",
        "2024-02-05",
        accepted_answer_id=11,
        score=15,
        comment_count=1,
    ),
    make_question(
        3,
        3,
        "<JAVA>",
        "2022-12-31T23:59:59.999999",
        score=50,
        answer_count=3,
        view_count=501,
    ),
    make_question(4, None, "<python><Diseño>", "2024-03-01", score=0),
    make_question(5, 4, "", "2019-08-31", answer_count=1),
    make_question(6, 5, None, "2024-05-01", score=2),
    make_question(7, 99, "<DISEN\u0303O>", score=-1),
    make_question(
        8, 2, "<java><python><php><c++>", "2022-06-01", comment_count=2, answer_count=0
    ),
    make_question(
        9, 3, "<Expresión-regular><python><java><😀><ｚ>", "2024-01-03", score=None
    ),
    make_question(30, 7, "<a><b>"),
    make_question(31, 8, "<b><a>"),
    answer(10, 1, 2, "2024-01-02T00:00:00.001999", score=None),
    answer(11, 1, 3, "2024-01-02T00:00:00.001999", score=5),
    answer(12, 1, 1, "2023-11-01", score=-2),
    answer(13, 2, 1, "2024-02-06", score=1),
    answer(14, 3, 1, "2024-03-01", score=0),
    answer(15, 404, 2),
    answer(16, None, 2),
    answer(17, 10, 3),
    answer(18, 4, None, "2024-03-02", score=3),
    answer(32, 30, 8),
    answer(2**62, 31, 7),
    make_question(20, 1, "<python>") | {"post_type_id": 5},
]
USERS = [
    user(1, "Ana"),
    user(2, "Ana"),
    user(3, "ana "),
    user(4),
    user(5, when="2025-01-01"),
    user(6, ""),
]
COMMENTS = [
    {
        "id": comment_id,
        "post_id": post_id,
        "user_id": user_id,
        "creation_date": at("2024-04-01"),
    }
    for comment_id, (post_id, user_id) in enumerate(
        [(1, 1), (1, None), (10, 99), (404, 2), (2, 77)]
    )
]
VOTES = [comment | {"vote_type_id": 2} for comment in COMMENTS]


def export_line(prefix: str, table: str, **fields) -> str:
    fields = {"creation_date": "2025-11-14T20:39:39.214"} | fields
    return prefix + ",".join(str(fields.get(name, "")) for name in TABLES[table])


def post_line(post_id, **fields) -> str:
    return export_line(
        "P|",
        "qa_posts",
        **{"id": post_id, "post_type_id": 1, "owner_user_id": 1} | fields,
    )


def user_line(user_id, **fields) -> str:
    return export_line("U|", "qa_users", id=user_id, **fields)


LINES = [
    "P|" + ",".join(["Id"] * 22),
    post_line(1, title="old"),
    post_line(1, title='" a, ""b"" \\ "', body='""'),
    post_line(1, score="x"),
    post_line(2, score=2**31),
    post_line(3, creation_date="2025-02-30T00:00:00.000"),
    post_line(4, creation_date=""),
    post_line(5, body='"never closed'),
    post_line(6) + ",",
    post_line(" 7"),
    post_line(2**63),
    post_line(8, post_type_id="02", parent_id=-5, body='"' + 'x"",' * 20_000 + '"'),
    post_line("?", post_type_id=2, parent_id=-5),
    post_line(9, post_type_id=2, parent_id="+1"),
    post_line(10, owner_user_id=500),
    "",
    "p|1",
    user_line(1, display_name="first", reputation=1),
    user_line(1, display_name='"Doe, J "'),
    user_line(99, reputation=7),
    user_line(500, reputation="many"),
    user_line(501, location="Here"),
]

WEATHER = [
    reading(1, "2024-01-02", prec="30,5", tmed="3"),
    reading(
        2,
        "2024-01-02",
        prec="Ip",
        tmed="-0,1",
        horatmin="7",
        horatmax=" 23:5 ",
        horaracha="24:00",
    ),
    reading(
        3,
        "2024-01-02",
        "9002",
        prec=" 20.0 ",
        sol="+1,25",
        dir="99",
        racha="1e3",
        horatmin="Varias",
    ),
    reading(
        4, "2024-01-03", prec="20,1", tmed="5,0", horatmin="12:60", horatmax="00:00"
    ),
    reading(5, "2024-01-03", "9002", prec="19,9"),
    reading(6, "2024-02-05", prec="0,0", tmed="--"),
    reading(7, "2024-03-01", prec="44", tmed="-5"),
    reading(8, "2024-05-01", prec="1"),
    reading(9, "2024-02-30", "9003", prec="1"),
    reading(10, "2024-2-6", prec="1"),
]

STORIES = [
    make_article(1, "old", "banca finanzas", url="https://news.example/2"),
    make_article(
        2,
        "ZORVIA y Quelmar",
        "La banca, el Banco de Ulmeda y las finanzas",
        vector=[1, 2],
        day="2025-12-15",
    ),
    make_article(
        3,
        "Zorvias",
        "Banco... ¡Ulmeda! meses luces intereses año_2025",
        vector=[1, 2],
        day="2026-01-02",
    ),
    make_article(
        4,
        "Hipotecas",
        "precio vivienda vivie\u0301ndas hipoteca luz",
        vector=[0.0],
        day="2026-01-03",
    ),
    make_article(5, "", "¿?", vector=[math.nan, 1]),
    make_article(
        6, "Quelmar finanzas", "BANCA banca año_2025 luz x", vector=[-1, 0.5, 3]
    ),
    make_article(7, "banka", "viviendas", vector=[math.inf]),
    make_article(8, "de la", "precio") | {"title_embedding": [1.0, 2.0]},
]


def video(description, duration="PT5M", count="21", comments=None) -> dict:
    comment_records = comments and [
        text and {"author": "a", "comment_text": text} for text in comments
    ]
    return {
        "description": description,
        "duration": duration,
        "comment_count": count,
        "comments": comment_records,
    }


CHANNELS = [
    {"channel_id": channel_id, "topic": topic, "videos": videos}
    for channel_id, topic, videos in [
        (1, "cocina", None),
        (2, "cocina", []),
        (
            3,
            "cocina",
            [
                None,
                video("ñ" * 51, comments=["¡GENIAL!", None, " \n", "malo genial", "?"]),
                video(None),
            ],
        ),
        (
            4,
            "ciencia",
            [
                video("😀" * 50),
                video(" a\tbb\x0bcc  dd " * 6, "P1DT2H"),
                video("horno " * 9, "PT299S"),
            ],
        ),
        (
            5,
            "ciencia",
            [
                video(
                    "dd Horno x" * 6,
                    "PT1H",
                    "0021",
                    ["x " * 512 + "malo", "x " * 511 + "malo"],
                )
            ],
        ),
        (
            10,
            "fitness",
            [
                video("horno nuevo horno " * 3, count="20"),
                video("nuevo " * 9, count="9" * 19),
            ],
        ),
        (-11, "fitness", [video(" \n ")]),
    ]
]


def _make_respondent(respondent_id: int) -> dict:
    rng = random.Random(respondent_id)
    answers = {name: rng.randrange(40) for name in HEALTH_FEATURES} | {"age": 9}
    missing_answers = (
        {rng.choice(HEALTH_FEATURES): None} if respondent_id % 4 == 0 else {}
    )
    return {
        "respondent_id": respondent_id,
        "diabetes_binary": [0, 1, 1, 0, 0, 1, None, 2][respondent_id % 8],
        **answers,
        **missing_answers,
    }


def _driver_fields(depot=None, **overrides) -> dict:
    return {"driver_id": 1, "driver_depot": depot, "vehicle_id": 1, **overrides}


TRIPS = [
    trip(1, 1, "2023-12-31T23:00", late=40, **_driver_fields("wrong")),
    trip(
        2,
        1,
        late=5,
        capacity=10,
        max_passengers=9,
        min_passengers=0,
        stop_codes=["a", "b", "a"],
        **_driver_fields(),
    ),
    trip(
        2,
        1,
        late=5,
        capacity=10,
        max_passengers=9,
        min_passengers=0,
        stop_codes=["a", "b", "a"],
        **_driver_fields(),
    ),
    trip(
        3,
        2,
        late=-5,
        capacity=0,
        max_passengers=0,
        stop_codes=["b", None],
        **_driver_fields("sur"),
    ),
    trip(
        4,
        3,
        "2024-01-07T23:59",
        late=5.001,
        capacity=20,
        max_passengers=25,
        stop_codes=[],
        **_driver_fields("sur"),
    ),
    trip(
        5,
        4,
        "2024-01-08T00:00",
        late=15,
        minutes=14 * 60,
        stop_codes=["b", None],
        **_driver_fields(),
    ),
    trip(
        6,
        5,
        "2024-01-22T08:00",
        late=15.5,
        stop_codes=["c"],
        capacity=10,
        **_driver_fields("Sur"),
    ),
    trip(7, 6, "2024-01-22T08:30", late=None),
    trip(8, 7, "2025-01-06T08:00", operated=False, capacity=10, max_passengers=10),
    trip(9, 8, "2022-03-01T08:00", late=-6),
    trip(10, 9, "2025-03-03T08:00", line=2),
    trip(11, 10, "2025-03-10T08:00", line=2),
]


def _make_part_issue(move_id, repair_id, opened_at, closed_at=None, vehicle=1) -> dict:
    timestamps = {
        "repair_opened_at": at(opened_at),
        "repair_closed_at": closed_at and at(closed_at),
    }
    return make_stock_movement(
        move_id,
        opened_at,
        -1,
        part=3,
        repair_id=repair_id,
        vehicle_id=vehicle,
        **timestamps,
    )


MOVES = [
    make_stock_movement(1, "2024-01-31T23:59", 5),
    make_stock_movement(1, "2024-01-31T23:59", 5),
    make_stock_movement(
        2,
        "2024-02-02",
        -7,
        workshop=2,
        cost="1.50",
        abc_class="A",
        supplier_id=1,
        supplier_name="Old",
    ),
    make_stock_movement(
        3, "2024-02-02", 0, workshop=2, cost="2.25", abc_class="A", supplier_id=1
    ),
    make_stock_movement(
        4,
        "2024-02-10",
        -1,
        cost="2.25",
        abc_class="A",
        supplier_id=1,
        supplier_name="New",
    ),
    make_stock_movement(
        5, "2024-02-05", 2, workshop=3, cost="9.99", abc_class="B", supplier_id=2
    ),
    make_stock_movement(6, "2024-02-05", 3, part=2, abc_class="A"),
    make_stock_movement(7, "2024-02-06", -2, part=2),
    make_stock_movement(8, "2024-03-06", -1, part=2),
    _make_part_issue(10, 1, "2024-02-01", "2024-02-02"),
    _make_part_issue(11, 1, "2024-02-01"),
    _make_part_issue(12, 2, "2024-03-03"),
    _make_part_issue(13, 3, "2024-03-03T00:00:01"),
    _make_part_issue(14, 4, "2024-02-20", "2024-02-20", vehicle=2),
    _make_part_issue(15, 5, "2024-02-21", "2024-02-19", vehicle=3),
    _make_part_issue(16, 6, "2024-02-19", vehicle=3),
]

REGISTER = [
    dict(
        zip(
            TABLES["vehicle_register"],
            (record_id, vehicle, at(day).date(), *attributes),
            strict=True,
        )
    )
    for record_id, (vehicle, day, *attributes) in enumerate(
        [
            (1, "2024-01-01", "norte", True, 50),
            (1, "2024-02-12", "este", True, 50),
            (1, "2024-02-12", "sur", True, 50),
            (1, "2024-02-22", "sur", False, 50),
            (1, "2024-02-15", "sur", True, 50),
            (1, "2024-03-03", "sur", True, None),
            (1, "2024-03-31", "sur", True, None),
            (2, "2030-01-01", "sur", True, None),
        ]
    )
]
SHIFTS = [
    dict(
        zip(
            TABLES["driver_shifts"],
            (*identifiers, at(f"2024-04-{start}"), at(f"2024-04-{end}"), *minutes),
            strict=True,
        )
    )
    for *identifiers, start, end, minutes in [
        (1, 1, "norte", "01T06:00", "01T19:00", (20, 760, 480)),
        (1, 1, "norte", "01T06:00", "01T19:00", (20, 760, 480)),
        (2, 1, "norte", "01T08:00", "01T15:00", (None, None, 480)),
        (3, 1, "sur", "02T05:00", "02T09:00", (0, 240, 480)),
        (4, None, "sur", "02T05:00", "02T09:00", (0, 240, None)),
        (5, None, "sur", "02T05:00", "02T09:00", (0, 240, 240)),
    ]
]

ALL_TABLES = {
    "qa_posts": POSTS,
    "qa_users": USERS,
    "qa_comments": COMMENTS,
    "qa_votes": VOTES,
    "qa_dump_lines": [
        {"line_id": line_id, "line": line} for line_id, line in enumerate(LINES)
    ],
    "weather_raw": WEATHER,
    "news_docs": STORIES,
    "documents": [
        {"doc_id": n, "text": text}
        for n, text in enumerate([None, "", " Casa\tcasa,\fa\xa0b\x0bc Casa"])
    ],
    "video_channels": CHANNELS,
    "health_survey": [
        _make_respondent(respondent_id) for respondent_id in range(-10, 60)
    ],
    "bus_trips": TRIPS,
    "stock_moves": MOVES,
    "vehicle_register": REGISTER,
    "driver_shifts": SHIFTS,
}
