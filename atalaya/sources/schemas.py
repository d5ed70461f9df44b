"""Explicit schemas for all input tables, with columns in file order. Schema inference is never used."""

VIDEO_FIELDS = {
    "video_id": "string",
    "title": "string",
    "published": "string",
    "description": "string",
    "duration": "string",
    "comment_count": "string",
    "comments": "array<struct<author: string, comment_text: string>>",
}


def video_array_type(*fields: str) -> str:
    """Return the DDL type of a channel's `videos` array, pruned to the given fields."""
    return f"array<struct<{', '.join(f'{name}: {VIDEO_FIELDS[name]}' for name in fields)}>>"


# Weather fields: date and station, followed by measurements and the times of their minima and maxima.
_WEATHER_FIELDS = """fecha indicativo nombre provincia
    altitud tmed prec tmin horatmin tmax horatmax dir velmedia racha horaracha sol
    presmax horapresmax presmin horapresmin hrmedia hrmax horahrmax hrmin horahrmin""".split()
WEATHER_HOURS = tuple(name for name in _WEATHER_FIELDS if name.startswith("hora"))
WEATHER_NUMBERS = tuple(
    name for name in _WEATHER_FIELDS[4:] if name not in WEATHER_HOURS
)

HEALTH_LABEL = "diabetes_binary"
HEALTH_FEATURES = tuple(
    """high_bp high_chol chol_check bmi smoker stroke heart_disease_or_attack phys_activity fruits veggies
    hvy_alcohol_consump any_healthcare no_docbc_cost gen_hlth ment_hlth phys_hlth diff_walk sex age
    education income""".split()
)

TABLES: dict[str, dict[str, str]] = {
    # Questions (type 1), answers (type 2) and other post types from a Q&A site.
    "qa_posts": {
        "id": "bigint",
        "accepted_answer_id": "bigint",
        "answer_count": "int",
        "body": "string",
        "closed_date": "timestamp",
        "comment_count": "int",
        "community_owned_date": "timestamp",
        "content_license": "string",
        "creation_date": "timestamp",
        "favorite_count": "int",
        "last_activity_date": "timestamp",
        "last_edit_date": "timestamp",
        "last_editor_display_name": "string",
        "last_editor_user_id": "bigint",
        "owner_display_name": "string",
        "owner_user_id": "bigint",
        "parent_id": "bigint",
        "post_type_id": "int",
        "score": "int",
        "tags": "string",
        "title": "string",
        "view_count": "int",
    },
    "qa_users": {
        "id": "bigint",
        "about_me": "string",
        "account_id": "bigint",
        "creation_date": "timestamp",
        "display_name": "string",
        "down_votes": "int",
        "last_access_date": "timestamp",
        "location": "string",
        "reputation": "int",
        "up_votes": "int",
        "views": "int",
        "website_url": "string",
    },
    "qa_comments": {
        "id": "bigint",
        "post_id": "bigint",
        "score": "int",
        "comment_text": "string",
        "creation_date": "timestamp",
        "user_id": "bigint",
        "user_display_name": "string",
        "content_license": "string",
    },
    "qa_votes": {
        "id": "bigint",
        "post_id": "bigint",
        "vote_type_id": "int",
        "creation_date": "timestamp",
        "user_id": "bigint",
        "bounty_amount": "int",
    },
    # Q&A text dump in arrival order. Each line is a CSV record prefixed with `P|` (post) or `U|` (user).
    "qa_dump_lines": {"line_id": "bigint", "line": "string"},
    # Daily station records in download order; a day may be downloaded again with corrections.
    "weather_raw": {"record_id": "bigint", **dict.fromkeys(_WEATHER_FIELDS, "string")},
    # Raw crawler responses.
    "news_fetches": {
        "fetch_id": "bigint",
        "spider": "string",
        "url": "string",
        "fetched_at": "timestamp",
        "status": "int",
        "body": "string",
    },
    # Crawled articles in load order; may contain duplicate URLs.
    "news_docs": {
        "file_id": "bigint",
        "folder": "string",
        "url": "string",
        "pub_date": "date",
        "title": "string",
        "content": "string",
        "document_type": "string",
        "title_embedding": "array<float>",
    },
    # Generic plain-text corpus.
    "documents": {"doc_id": "bigint", "text": "string"},
    # One nested record per channel.
    "video_channels": {
        "channel_id": "bigint",
        "channel_name": "string",
        "topic": "string",
        "videos": video_array_type(*VIDEO_FIELDS),
    },
    # Integer-coded survey responses; null means the respondent declined to answer.
    "health_survey": {
        "respondent_id": "bigint",
        **dict.fromkeys((HEALTH_LABEL, *HEALTH_FEATURES), "int"),
    },
    # Trip reports; may contain duplicates. A later report for a trip supersedes earlier ones.
    "bus_trips": {
        "report_id": "bigint",
        "trip_id": "bigint",
        "reported_at": "timestamp",
        "line_id": "bigint",
        "itinerary_id": "bigint",
        "stop_codes": "array<string>",
        "vehicle_id": "bigint",
        "driver_id": "bigint",
        "driver_depot": "string",
        "driver_contract": "string",
        "planned_departure": "timestamp",
        "planned_arrival": "timestamp",
        "operated": "boolean",
        "actual_departure": "timestamp",
        "actual_arrival": "timestamp",
        "capacity": "int",
        "max_passengers": "int",
        "min_passengers": "int",
    },
    # Inbound and outbound workshop stock movements in posting order; may contain duplicates.
    "stock_moves": {
        "move_id": "bigint",
        "moved_at": "timestamp",
        "part_id": "bigint",
        "workshop_id": "bigint",
        "quantity": "int",
        "unit_cost": "decimal(10,2)",
        "abc_class": "string",
        "supplier_id": "bigint",
        "supplier_name": "string",
        "repair_id": "bigint",
        "vehicle_id": "bigint",
        "repair_opened_at": "timestamp",
        "repair_closed_at": "timestamp",
    },
    # Driver roster, one shift per row; may contain duplicates.
    "driver_shifts": {
        "shift_id": "bigint",
        "driver_id": "bigint",
        "depot": "string",
        "starts_at": "timestamp",
        "ends_at": "timestamp",
        "break_minutes": "int",
        "paid_minutes": "int",
        "agreed_minutes": "int",
    },
    # Effective-dated vehicle records; each is valid until the vehicle's next record.
    "vehicle_register": {
        "entry_id": "bigint",
        "vehicle_id": "bigint",
        "valid_from": "date",
        "depot": "string",
        "in_fleet": "boolean",
        "capacity": "int",
    },
}


def get_schema_ddl(table: str, **type_overrides: str) -> str:
    """Return the table's schema as a DDL string, applying any per-column `type_overrides`."""
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in (TABLES[table] | type_overrides).items()
    )
