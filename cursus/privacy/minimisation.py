"""Data minimisation: filter and audit trainee API payloads against the field allow-list."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    explode,
    map_filter,
    transform,
    transform_values,
)

from cursus.functions.parsing import json_is_null
from cursus.model import TRAINEE_PAGES
from cursus.plans.api_load import TRAINEE_ORDER, mask_inactive_emails
from cursus.sources.chunks import explode_records
from cursus.sources.feeds import (
    TRAINEE_FIELDS,
    parse_session_entries,
    parse_non_stale_trainee_entries,
)
from cursus.sources.json_records import parse_envelopes
from cursus.sources.scratch import stage_all

ALLOWED_FIELDS = [field.name for field in TRAINEE_FIELDS]


def minimised_trainee_records(
    pages: DataFrame, responses: DataFrame, today: date
) -> DataFrame:
    """Return the lineage and allowed fields of valid, non-stale records, with emails masked for inactive sessions."""
    sessions, trainees = stage_all(
        parse_session_entries(responses).select("run_id", "valid", "id", "date_fin"),
        parse_non_stale_trainee_entries(pages).drop("faults"),
    )
    masked = mask_inactive_emails(trainees.filter("valid"), sessions, today)
    return masked.select(*TRAINEE_ORDER, *ALLOWED_FIELDS)


def forbidden_fields(pages: DataFrame) -> DataFrame:
    """Count the records and runs that contain each top-level field outside the allow-list.

    Values are replaced with a not-null flag before the first shuffle.
    """
    extra_field_flags = transform(
        "records",
        lambda record: transform_values(
            map_filter(record, lambda name, _: ~name.isin(ALLOWED_FIELDS)),
            lambda _, value: ~json_is_null(value),
        ),
    )
    envelopes = parse_envelopes(pages, "map<string, variant>")
    return (
        explode_records(
            envelopes.withColumn("records", extra_field_flags), TRAINEE_PAGES.key
        )
        .select("run_id", explode("record").alias("field", "filled"))
        .groupBy("field")
        .agg(
            count("*").alias("nb_records"),
            count_if("filled").alias("nb_filled"),
            count_distinct("run_id").alias("nb_runs"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
    )
