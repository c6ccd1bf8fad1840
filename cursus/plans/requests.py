"""Process privacy requests by exporting or erasing all data stored about a person.

A request specifies one email address. It covers all enrolments of that address's owner, and the feedback submitted
under any of their addresses, in plaintext or pseudonymised. An address shared by several people is ambiguous,
so it is never used for matching. Addresses are staged only as hashes, and only while the step runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    sha2,
    substring,
    when,
)

from cursus.functions.domain import (
    PSEUDONYM_LENGTH,
    count_or_zero,
    is_plaintext_email,
    may_be_pseudonym,
    pseudonym,
)
from cursus.functions.text import normalise_text, strip
from cursus.model import FEEDBACKS, SESSIONS, TRAINEES
from cursus.operators.constraints import first_violated_rule
from cursus.operators.groups import splittable_join, union_all
from cursus.privacy.people import resolve_identities
from cursus.sources.scratch import stage
from cursus.sources.warehouse import Warehouse

ERASE, EXPORT = "erase", "export"
SERVED = "served"
NOTHING_FOUND = "nothing_found"
REFUSED = "refused"

COVERED_ROWS = "request_rows"
REQUEST_LOG = "request_log"


def process_privacy_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Publish the exports, the trainee and feedback tables without the erased rows, and a request log as one step.

    All requests read the same snapshot of the tables. Returns the `request_id`, `kind`, `table_name` and `id` of each
    matched row. Exports are written to the tables `exported_stagiaires` and `exported_feedbacks`.
    """
    trainees, feedbacks, sessions = warehouse.read_all(TRAINEES, FEEDBACKS, SESSIONS)
    with warehouse.step("serve_privacy_requests") as step:
        identities = resolve_identities(trainees, sessions, counted=False)
        enrolments = stage(
            trainees.select(
                "id", _hash_normalised_email("email"), _case_variant_pseudonym("email")
            ).join(identities, "id", "left")
        )
        email_owners = stage(_resolve_email_owners(enrolments, feedbacks))
        validated = stage(_validate_requests(requests, email_owners))
        accepted = validated.filter(isnull("reason"))
        matches_by_table = {
            TRAINEES: splittable_join(
                accepted.dropna(subset="person_id"), enrolments, ["person_id"]
            ),
            FEEDBACKS: _match_feedbacks_to_requests(accepted, email_owners, feedbacks),
        }
        labelled_matches = (
            df.select("request_id", "kind", lit(table.name).alias("table_name"), "id")
            for table, df in matches_by_table.items()
        )
        matched_rows = step.write(COVERED_ROWS, union_all(*labelled_matches))
        outputs = {}
        for table in matches_by_table:
            stored, table_matches = warehouse.read(table), matched_rows.filter(
                col("table_name") == table.name
            )
            outputs[table] = stored.join(
                table_matches.filter(col("kind") == ERASE), "id", "left_anti"
            )
            exported = table_matches.filter(col("kind") == EXPORT).join(stored, "id")
            outputs[f"exported_{table.label}"] = exported.select(
                "request_id", *table.columns
            )
        step.write_all(outputs)
        outcome_counts = {
            name: count_if(col("outcome") == name)
            for name in (SERVED, NOTHING_FOUND, REFUSED)
        }
        step.append(
            REQUEST_LOG, _build_request_log(validated, matched_rows), **outcome_counts
        )
    return matched_rows


def _hash_normalised_email(email_column: str) -> Column:
    """Return the SHA-256 digest of the trimmed, lowercased email, or null if the value is not a plaintext email."""
    return when(
        is_plaintext_email(email_column), sha2(normalise_text(email_column), 256)
    ).alias("digest")


def _has_uppercase(email_column: str) -> Column:
    return is_plaintext_email(email_column) & (col(email_column) != lower(email_column))


def _case_variant_pseudonym(email_column: str) -> Column:
    """Return the pseudonym of an email with uppercase letters. The lowercase form's pseudonym is its digest prefix."""
    return when(_has_uppercase(email_column), pseudonym(strip(email_column))).alias(
        "spelling"
    )


def _resolve_email_owners(enrolments: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """Return each email's case-variant pseudonyms and, for trainee emails, a `shared` flag and any sole `person_id`."""
    min_person_id = F.min("person_id")
    max_person_id = F.max("person_id")
    email_column = "stagiaire_email"
    case_variants = feedbacks.filter(_has_uppercase(email_column)).select(
        _hash_normalised_email(email_column), _case_variant_pseudonym(email_column)
    )
    addresses = union_all(enrolments.dropna(subset="digest"), case_variants).groupBy(
        "digest"
    )
    return addresses.agg(
        (min_person_id != max_person_id).alias("shared"),
        when(min_person_id == max_person_id, min_person_id).alias("person_id"),
        collect_set("spelling").alias("spellings"),
    )


def _validate_requests(requests: DataFrame, email_owners: DataFrame) -> DataFrame:
    """Return each request with its person, its original-case and lowercase pseudonyms, and any rejection `reason`."""
    request_pseudonyms = array(
        pseudonym(strip("address")), pseudonym(normalise_text("address"))
    ).alias("pseudonyms")
    hashed_requests = requests.select(
        "request_id", "kind", _hash_normalised_email("address"), request_pseudonyms
    )
    rules = {
        "unknown_kind": ~coalesce(col("kind").isin(ERASE, EXPORT), lit(False)),
        "no_address": isnull("digest"),
        "shared_address": col("shared"),
    }
    return splittable_join(
        hashed_requests, email_owners, ["digest"], "left"
    ).withColumn("reason", first_violated_rule(rules))


def _match_feedbacks_to_requests(
    accepted: DataFrame, email_owners: DataFrame, feedbacks: DataFrame
) -> DataFrame:
    """Return the feedback ids for each request. The join key, `signature`, is a plaintext email's digest or a pseudonym."""
    request_columns = ["request_id", "kind"]
    person_emails = (
        accepted.select(*request_columns, "person_id")
        .dropna(subset="person_id")
        .join(email_owners, "person_id")
    )
    key_variants = concat(
        array("digest", substring("digest", 1, PSEUDONYM_LENGTH)),
        *(coalesce(column, array()) for column in ("spellings", "pseudonyms")),
    )
    request_keys = union_all(accepted, person_emails).select(
        *request_columns, explode(key_variants).alias("signature")
    )
    identifiable_feedbacks = feedbacks.filter(
        is_plaintext_email("stagiaire_email") | may_be_pseudonym("stagiaire_email")
    )
    identifiable_feedbacks = identifiable_feedbacks.select(
        "id",
        coalesce(_hash_normalised_email("stagiaire_email"), "stagiaire_email").alias(
            "signature"
        ),
    )
    return splittable_join(
        identifiable_feedbacks, stage(request_keys.distinct()), ["signature"]
    )


def _build_request_log(validated: DataFrame, matched_rows: DataFrame) -> DataFrame:
    counts = matched_rows.groupBy("request_id").agg(count("*").alias("nb_rows"))
    outcome = (
        when(isnotnull("reason"), REFUSED)
        .when(isnull("nb_rows"), NOTHING_FOUND)
        .otherwise(SERVED)
    )
    requests_with_counts = validated.join(counts, "request_id", "left")
    return requests_with_counts.select(
        "request_id", outcome.alias("outcome"), "reason", count_or_zero("nb_rows")
    )
