"""Display fields derived per row with built-in expressions only.

These are the card, label and profile fields of the work board, asset list,
calendar and activity feed, computed as whole-table jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.functions.dates import DATE_KEY, DAY_TITLE, MONTH_TITLE, age_label, short_date, \
    warranty_band, warranty_days, warranty_label
from upkeep.functions.predicates import blank_to_null, is_open
from upkeep.functions.text import capitalize, first_name, initials, stage_label, trim_ws
from upkeep.model import Model
from upkeep.operators.views import lookup


def equipment_warranty(equipment: DataFrame, as_of: dt.date) -> DataFrame:
    return equipment.select(
        F.col("id").alias("equipment_id"), warranty_days(as_of).cast("int").alias("days_left"),
        warranty_band(as_of).alias("band"), warranty_label(as_of).alias("label"))


def activity_feed(m: Model, now: dt.datetime) -> DataFrame:
    df = lookup(m.requests.select("id", "subject", "stage", "created_at", "equipment_id"),
                "equipment_id", m.equipment, equipment_name="name")
    return df.select("id", "subject", age_label(now).alias("age"), stage_label().alias("stage_label"),
                     F.coalesce("equipment_name", F.lit("Unknown Equipment")).alias("equipment_name"))


def request_cards(m: Model, requests: DataFrame | None = None) -> DataFrame:
    """Assignee initials and first name, capitalised priority and the scheduled date label."""
    df = requests if requests is not None else m.requests
    df = lookup(df, "assigned_to", m.users, assignee_name="name")
    return df.select(
        "*",
        initials("assignee_name").alias("initials"),
        first_name("assignee_name").alias("first_name"),
        F.coalesce(capitalize("priority"), F.lit("Medium")).alias("priority_label"),
        F.coalesce(short_date("scheduled_date"), F.lit("-")).alias("date_label"))


def equipment_cards(m: Model, as_of: dt.date) -> DataFrame:
    has_open = (m.requests.where(is_open()).select(F.col("equipment_id").alias("id")).distinct()
                .withColumn("has_open", F.lit(True)))
    return (m.equipment.join(has_open, "id", "left").select(
        "id",
        F.coalesce(blank_to_null("serial_number"), F.lit("No Serial")).alias("serial_label"),
        F.coalesce(blank_to_null("location"), F.lit("-")).alias("location_label"),
        F.coalesce(capitalize(blank_to_null("category")), F.lit("Other")).alias("category_label"),
        F.coalesce("has_open", F.lit(False)).alias("has_open"),
        warranty_label(as_of).alias("warranty_label"),
        F.when(F.col("status") == "scrapped", F.concat("name", F.lit(" (Scrapped)")))
        .otherwise(F.col("name")).alias("picker_label")))


def user_profiles(users: DataFrame, avatar_base: str) -> DataFrame:
    display = F.coalesce(blank_to_null("name"), blank_to_null("email"), F.lit("User"))
    return users.select(
        "id", display.alias("display_name"), F.upper(F.substring(display, 1, 1)).alias("initial"),
        F.coalesce(blank_to_null("avatar"), F.concat(F.lit(avatar_base), F.col("id").cast("string")))
        .alias("avatar_url"))


def calendar_labels(requests: DataFrame) -> DataFrame:
    d = F.col("scheduled_date")
    return requests.where(d.isNotNull()).select(
        "id", F.date_format(d, DATE_KEY).alias("date_key"), F.date_format(d, MONTH_TITLE).alias("month_title"),
        F.date_format(d, DAY_TITLE).alias("day_title"), stage_label().alias("stage_label"))


# Shape of an e-mail address: one @, no white space, text before it, and after
# it some text, a dot and at least one more character.
_NOT_WS_AT = r"[^\s@\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"
EMAIL_SHAPE = rf"^{_NOT_WS_AT}+@{_NOT_WS_AT}+\.{_NOT_WS_AT}+\z"


def validate_signups(batch: DataFrame) -> DataFrame:
    """First failure per submission: 'name' (under 2 characters after trimming), else 'email'.

    `batch` has seq, name and email; NULL counts as empty.
    """
    name = F.coalesce(trim_ws("name"), F.lit(""))
    email = F.coalesce(trim_ws("email"), F.lit(""))
    error = (F.when(F.char_length(name) < 2, F.lit("name"))
             .when(~email.rlike(EMAIL_SHAPE), F.lit("email")))
    return batch.select("seq", name.alias("name"), email.alias("email"), error.alias("error"))
