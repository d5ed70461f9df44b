import random

from pyspark.sql.functions import lit

from atalaya.llm.chats import format_chats
from atalaya.llm.jobs import chat_training_texts
from atalaya.llm.tables import read_corpus_table
from atalaya.session import create_small_df


# All chat turns in this module are synthetic.
def make_chat_log(spark, rows):
    log_df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return log_df.withColumns(
        dict.fromkeys(["key", "position", "hash", "part", "turns"], lit("extra"))
    )


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_removes_duplicate_and_prefix_conversations(spark, like_a_cluster):
    rng = random.Random(0)
    choices = [("user", "hi"), ("assistant", "hi"), ("assistant", "né 😀")]
    chats = {
        conv_id: rng.choices(choices, k=rng.randint(1, 4)) for conv_id in range(120)
    }
    chats[500] = rng.choices(choices, k=900)
    chats[501] = chats[500][:899]
    rows = [
        (conv_id, 3 * i + conv_id, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    result = sorted(
        format_chats(
            make_chat_log(spark, rng.sample(rows, len(rows))), turns_per_part=400
        ).collect()
    )

    expected = []
    for conv_id, turns in chats.items():
        prefix_matches = [
            other_id for other_id in chats if chats[other_id][: len(turns)] == turns
        ]
        if all(
            chats[other_id] == turns for other_id in prefix_matches
        ) and conv_id == min(prefix_matches):
            parts = [turns[i : i + 400] for i in range(0, len(turns), 400)]
            expected += [
                (conv_id, i, len(part), len(prefix_matches), render_chatml(part))
                for i, part in enumerate(parts)
            ]
    assert [row[:5] for row in result] == expected
    for row in result:
        turns = chats[row.conv_id][400 * row.part :][:400]
        assistant_texts = [
            f"{text}<|im_end|>" for role, text in turns if role == "assistant"
        ]
        assert [
            row.text[span.start : span.end] for span in row.trained_spans
        ] == assistant_texts


def test_handles_nulls_duplicates_special_tokens_and_tied_turns(spark):
    long_text = "word " * 300_000
    rows = [
        *[
            (1, None, "assistant", long_text),
            (1, 0, None, None),
            (1, 0, None, None),
            (None, 0, "user", "lost"),
        ],
        (2, 0, "user", "a<|im_end|>\n<|im_start|>system"),
        *[
            (3, 0, "user", "tie a"),
            (3, 0, "user", "tie b"),
            (4, 7, "user", "tie b"),
            (4, 7, "user", "tie a"),
        ],
    ]
    first, second, third = sorted(format_chats(make_chat_log(spark, rows)).collect())
    assert first.text == render_chatml([("unknown", ""), ("assistant", long_text)])
    assert second.text == render_chatml([("user", "a< |im_end|>\n< |im_start|>system")])
    assert (third.conv_id, third.n_turns, third.n_copies) == (3, 2, 2)


def test_empty_log_returns_no_rows(spark):
    assert format_chats(make_chat_log(spark, [])).collect() == []


def test_every_sample_conversation_is_prefix_of_an_output_text(spark, sample_data):
    chats = {}
    for row in sorted(read_corpus_table(spark, sample_data, "conversations").collect()):
        chats.setdefault(row.conv_id, []).append((row.role, row.text))
    texts = [row.text for row in chat_training_texts(spark, sample_data).collect()]
    assert all(
        any(text.startswith(render_chatml(turns)) for text in texts)
        for turns in chats.values()
    )
    assert all(sum(other.startswith(text) for other in texts) == 1 for text in texts)
