"""Runnable display-field jobs: warranty, activity feed, cards, profiles, labels, sign-ups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.clock import AS_OF, NOW
from upkeep.functions.json_body import parse_body, raw
from upkeep.model import Model, read_feed
from upkeep.operators import enrich as E


def equipment_warranty(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return E.equipment_warranty(Model.load(spark, path).equipment, as_of)


EQUIPMENT_WARRANTY_SQL = """
SELECT id AS equipment_id, CAST(warranty_expiry - DATE '2025-06-30' AS INTEGER) AS days_left,
  CASE WHEN warranty_expiry IS NULL THEN 'none'
       WHEN warranty_expiry - DATE '2025-06-30' < 0 THEN 'expired'
       WHEN warranty_expiry - DATE '2025-06-30' < 30 THEN 'warning' ELSE 'ok' END AS band,
  CASE WHEN warranty_expiry IS NULL THEN '-'
       WHEN warranty_expiry - DATE '2025-06-30' < 0 THEN 'Expired'
       WHEN warranty_expiry - DATE '2025-06-30' < 30
         THEN CAST(warranty_expiry - DATE '2025-06-30' AS VARCHAR) || 'd left'
       ELSE strftime(warranty_expiry, '%b ') || CAST(day(warranty_expiry) AS VARCHAR)
            || strftime(warranty_expiry, ', %Y') END AS label
FROM equipment
"""


def activity_feed(spark: SparkSession, path: str, now: dt.datetime = NOW) -> DataFrame:
    return E.activity_feed(Model.load(spark, path), now)


_ELAPSED_US = "(epoch_us(TIMESTAMP '2025-06-30 12:00:00') - epoch_us(r.created_at))"

ACTIVITY_FEED_SQL = f"""
SELECT r.id, r.subject,
  CASE WHEN r.created_at IS NULL THEN '-'
       WHEN {_ELAPSED_US} // 60000000 < 1 THEN 'Just now'
       WHEN {_ELAPSED_US} // 60000000 < 60 THEN CAST({_ELAPSED_US} // 60000000 AS VARCHAR) || 'm ago'
       WHEN {_ELAPSED_US} // 3600000000 < 24 THEN CAST({_ELAPSED_US} // 3600000000 AS VARCHAR) || 'h ago'
       WHEN {_ELAPSED_US} // 86400000000 < 7 THEN CAST({_ELAPSED_US} // 86400000000 AS VARCHAR) || 'd ago'
       ELSE strftime(r.created_at, '%b ') || CAST(day(r.created_at) AS VARCHAR) || strftime(r.created_at, ', %Y')
  END AS age,
  CASE r.stage WHEN 'new' THEN 'New' WHEN 'in_progress' THEN 'In Progress' WHEN 'repaired' THEN 'Repaired'
               WHEN 'scrap' THEN 'Scrapped' ELSE r.stage END AS stage_label,
  coalesce(e.name, 'Unknown Equipment') AS equipment_name
FROM requests r LEFT JOIN equipment e ON e.id = r.equipment_id
"""


def request_cards(spark: SparkSession, path: str) -> DataFrame:
    return E.request_cards(Model.load(spark, path)).select(
        "id", "initials", "first_name", "priority_label", "date_label")


def equipment_cards(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return E.equipment_cards(Model.load(spark, path), as_of)


EQUIPMENT_CARDS_SQL = """
SELECT e.id,
  coalesce(nullif(e.serial_number, ''), 'No Serial') AS serial_label,
  coalesce(nullif(e.location, ''), '-') AS location_label,
  coalesce(upper(substr(nullif(e.category, ''), 1, 1)) || substr(nullif(e.category, ''), 2), 'Other')
    AS category_label,
  e.id IN (SELECT equipment_id FROM requests
           WHERE stage IS NOT NULL AND stage NOT IN ('repaired', 'scrap')) AS has_open,
  CASE WHEN e.warranty_expiry IS NULL THEN '-'
       WHEN e.warranty_expiry - DATE '2025-06-30' < 0 THEN 'Expired'
       WHEN e.warranty_expiry - DATE '2025-06-30' < 30
         THEN CAST(e.warranty_expiry - DATE '2025-06-30' AS VARCHAR) || 'd left'
       ELSE strftime(e.warranty_expiry, '%b ') || CAST(day(e.warranty_expiry) AS VARCHAR)
            || strftime(e.warranty_expiry, ', %Y') END AS warranty_label,
  CASE WHEN e.status = 'scrapped' THEN e.name || ' (Scrapped)' ELSE e.name END AS picker_label
FROM equipment e
"""


# Fallback avatar address of users without a picture.
AVATAR_BASE = "https://img.example.net/fallback/"


def user_profiles(spark: SparkSession, path: str, avatar_base: str = AVATAR_BASE) -> DataFrame:
    return E.user_profiles(Model.load(spark, path).users, avatar_base)


USER_PROFILES_SQL = """
SELECT id, coalesce(nullif(name, ''), nullif(email, ''), 'User') AS display_name,
       upper(substr(coalesce(nullif(name, ''), nullif(email, ''), 'User'), 1, 1)) AS initial,
       coalesce(nullif(avatar, ''), 'https://img.example.net/fallback/' || CAST(id AS VARCHAR)) AS avatar_url
FROM users
"""


def calendar_labels(spark: SparkSession, path: str) -> DataFrame:
    return E.calendar_labels(Model.load(spark, path).requests)


CALENDAR_LABELS_SQL = """
SELECT id, strftime(scheduled_date, '%Y-%m-%d') AS date_key, strftime(scheduled_date, '%B %Y') AS month_title,
       strftime(scheduled_date, '%A, %B ') || CAST(day(scheduled_date) AS VARCHAR)
         || strftime(scheduled_date, ', %Y') AS day_title,
       CASE stage WHEN 'new' THEN 'New' WHEN 'in_progress' THEN 'In Progress' WHEN 'repaired' THEN 'Repaired'
                  WHEN 'scrap' THEN 'Scrapped' ELSE stage END AS stage_label
FROM requests WHERE scheduled_date IS NOT NULL
"""


def signup_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Sign-up calls of the api_calls feed as (seq, name, email) text; bad bodies give NULLs."""
    calls = read_feed(spark, path, "api_calls").where(
        (F.col("method") == "POST") & (F.col("route") == "/auth/register")).dropDuplicates(["seq"])
    body = parse_body("body")
    return calls.select("seq", raw(body, "name").alias("name"), raw(body, "email").alias("email"))


def validate_signups(spark: SparkSession, path: str) -> DataFrame:
    return E.validate_signups(signup_submissions(spark, path))
