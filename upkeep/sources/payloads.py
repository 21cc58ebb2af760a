"""Raw write calls: JSON bodies decoded into key lists, and bulk loads keyed by natural keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.functions import json_body as J


def ingest_payloads(api_calls: DataFrame) -> DataFrame:
    """POST and PUT calls, one row per seq: whether the body is a JSON object, its keys and null keys.

    DELETE calls carry no body and give no row.
    """
    c = api_calls.where(F.col("method").isin("POST", "PUT")).dropDuplicates(["seq"])
    m = J.parse_body("body")
    ok = m.isNotNull()
    return c.select(
        "seq", "route", ok.alias("ok"), F.when(~ok, F.lit("malformed")).alias("error"),
        F.when(ok, J.sorted_keys(m)).otherwise(F.array().cast("array<string>")).alias("set_fields"),
        F.when(ok, J.null_keys(m)).otherwise(F.array().cast("array<string>")).alias("null_fields"))


def resolve_natural_keys(batch: DataFrame, teams: DataFrame, users: DataFrame) -> DataFrame:
    """Turn (load_id, team_name, email) into ids.

    A key resolves when exactly one row holds it (exact, case-sensitive);
    'ambiguous' when several do (that id stays NULL), 'missing' when the key
    is NULL or unmatched; ambiguous wins over missing.  Lookups are one row
    per key (a partial aggregate), so the join never fans out.
    """
    team_keys = teams.groupBy(F.col("name").alias("team_name")).agg(
        F.min("id").alias("_team_id"), F.count(F.lit(1)).alias("_teams"))
    user_keys = users.groupBy("email").agg(F.min("id").alias("_user_id"), F.count(F.lit(1)).alias("_users"))
    d = batch.join(team_keys, "team_name", "left").join(user_keys, "email", "left")
    team_ok = F.col("_teams") == 1
    user_ok = F.col("_users") == 1
    ambiguous = (F.col("_teams") > 1) | (F.col("_users") > 1)
    status = (F.when(F.coalesce(ambiguous, F.lit(False)), F.lit("ambiguous"))
              .when(F.coalesce(team_ok & user_ok, F.lit(False)), F.lit("ok")).otherwise(F.lit("missing")))
    return d.select("load_id", F.when(team_ok, F.col("_team_id")).alias("team_id"),
                    F.when(user_ok, F.col("_user_id")).alias("user_id"), status.alias("status"))
