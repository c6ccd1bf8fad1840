"""Data quality audits and column profiling for the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from cursus.functions.domain import count_or_zero, is_plaintext_email, has_valid_rating
from cursus.model import (
    STATUS_ACTIVE,
    CONTRACTS,
    FEEDBACK_KEY,
    FEEDBACKS,
    SESSIONS,
    STATUS_SETTLED,
    STORED_TABLES,
    TRAINEES,
    Table,
)
from cursus.operators.constraints import find_rule_violations, find_duplicates, orphans
from cursus.operators.groups import union_all, with_group_aggregates
from cursus.sources.warehouse import Warehouse

Tables = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class Check:
    """Named checks on one table. `failures` holds the `check_name` and row `id` of each violation."""

    table: Table
    names: tuple[str, ...]
    failures: DataFrame

    @classmethod
    def of_rows(cls, table: Table, rule_name: str, failing_rows: DataFrame) -> Check:
        name = f"{table.label}.{rule_name}"
        return cls(
            table, (name,), failing_rows.select(lit(name).alias("check_name"), "id")
        )

    @classmethod
    def of_rules(
        cls, table: Table, df: DataFrame, rules: Mapping[str, Column]
    ) -> Check:
        qualified_rules = {
            f"{table.label}.{rule_name}": is_violated
            for rule_name, is_violated in rules.items()
        }
        return cls(
            table,
            tuple(qualified_rules),
            find_rule_violations(df, qualified_rules, "check_name").select(
                "check_name", "id"
            ),
        )


def required_checks(tables: Tables) -> list[Check]:
    """Build not-null checks for required columns."""
    return [
        Check.of_rules(
            table,
            df,
            {
                f"{f.name}.required": isnull(f.name)
                for f in table.fields
                if not f.nullable
            },
        )
        for table, df in tables.items()
    ]


def length_checks(tables: Tables) -> list[Check]:
    """Build maximum length checks for string columns. Numeric limits are already enforced by the data types."""
    return [
        Check.of_rules(
            table,
            df,
            {
                f"{f.name}.length": length(f.name) > f.max_length
                for f in table.fields
                if f.max_length
            },
        )
        for table, df in tables.items()
    ]


def unique_checks(tables: Tables) -> list[Check]:
    """Build uniqueness checks for primary and unique keys."""
    return [
        Check.of_rows(table, f"{'+'.join(key)}.unique", find_duplicates(df, key))
        for table, df in tables.items()
        for key in (table.key, *table.unique)
    ]


def parent_checks(tables: Tables) -> list[Check]:
    """Build referential integrity checks for foreign keys."""
    return [
        Check.of_rows(table, field.name, orphans(df, field.name, tables[field.parent]))
        for table, df in tables.items()
        for field in table.fields
        if field.parent
    ]


def business_checks(tables: Tables) -> list[Check]:
    """Build checks for the feedback natural key and the business rules that loads do not enforce on stored rows."""
    rules = {
        FEEDBACKS: {"note_globale": ~has_valid_rating()},
        SESSIONS: {"date_fin": col("date_fin") < col("date_debut")},
        CONTRACTS: {"statut": ~col("statut").isin(STATUS_ACTIVE, STATUS_SETTLED)},
        TRAINEES: {"email": isnotnull("email") & ~is_plaintext_email("email")},
    }
    natural_key_check = Check.of_rows(
        FEEDBACKS, "key", find_duplicates(tables[FEEDBACKS], FEEDBACK_KEY)
    )
    return [
        natural_key_check,
        *(Check.of_rules(table, tables[table], rule) for table, rule in rules.items()),
    ]


def run_checks(
    warehouse: Warehouse, name: str, *check_builders: Callable[[Tables], list[Check]]
) -> DataFrame:
    """Publish `<name>_failures` and return one summary row per check, including those that passed.

    Each row has the checked table's row count, the number of failing rows and their lowest id.
    """
    tables = {table: warehouse.read(table) for table in STORED_TABLES}
    with warehouse.step(name) as step:
        checks = [
            check for build_checks in check_builders for check in build_checks(tables)
        ]
        failures = step.write(
            f"{name}_failures",
            union_all(*(check.failures for check in checks)),
            failures=count("*"),
        )
    return _summarise_checks(checks, tables, failures)


def _summarise_checks(
    checks: list[Check], tables: Tables, failures: DataFrame
) -> DataFrame:
    check_names = {
        table: [
            name for check in checks if check.table == table for name in check.names
        ]
        for table in tables
    }
    row_counts = (
        df.agg(count("*").alias("nb_rows")).select(
            explode(lit(check_names[table])).alias("check_name"), "nb_rows"
        )
        for table, df in tables.items()
        if check_names[table]
    )
    failure_counts = failures.groupBy("check_name").agg(
        count("*").alias("nb_failed"), F.min("id").alias("first_id")
    )
    return (
        union_all(*row_counts)
        .join(failure_counts, "check_name", "left")
        .withColumn("nb_failed", count_or_zero("nb_failed"))
    )


def profile_table(table: Table, df: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts and maximum string length in a single scan."""

    def build_column_stats(name: str, data_type: str) -> Column:
        max_length = (
            F.max(length(name)) if data_type == "string" else lit(None).cast("int")
        )
        return struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("nb_rows"),
            count_if(isnull(name)).alias("nb_nulls"),
            count_distinct(name).alias("nb_distinct"),
            max_length.alias("max_length"),
        )

    column_stats = array(
        *(build_column_stats(field.name, field.type) for field in table.fields)
    )
    return df.agg(column_stats.alias("columns")).select(inline("columns"))


def find_anonymous_duplicates(feedbacks: DataFrame) -> DataFrame:
    """Return anonymous rows that duplicate a row from an earlier load of the same file, with the `original_id`.

    Identical rows within one load all count as originals, since different people may give the same feedback.
    """
    dedup_keys = [
        "session_id",
        "date_saisie",
        "note_globale",
        "comment_digest",
        "source_csv",
    ]
    # Hashing keeps long comments out of the shuffle and bounds the size of the grouping keys.
    hashed = feedbacks.withColumn("comment_digest", unhex(sha2("commentaire", 256)))
    anonymous = hashed.filter(isnull("stagiaire_email") & isnotnull("created_at"))
    with_original = with_group_aggregates(
        anonymous,
        dedup_keys,
        spread_by=["id"],
        original=(F.min, struct("created_at", "id")),
    )
    duplicates = with_original.filter("created_at > original.created_at")
    return duplicates.selectExpr(
        "id", "session_id", "created_at", "original.id AS original_id"
    )
