"""Locate all data stored about a person, for data subject access and erasure requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from cursus.functions.domain import (
    count_or_zero,
    is_plaintext_email,
    may_be_pseudonym,
    pseudonym,
)
from cursus.functions.text import normalise_text, strip
from cursus.operators.components import connected_components
from cursus.operators.groups import union_all, with_group_aggregates
from cursus.sources.scratch import stage


def build_email_index(trainees: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """For each lower-cased email, count the rows that store it in plaintext and the feedback linked by pseudonym.

    Pseudonyms are case-sensitive, so one is computed for each case variant of the address that is still stored.
    """

    def select_occurrences(
        df: DataFrame, email: Column, count_column: str
    ) -> DataFrame:
        return df.select(
            email.alias("spelling"), "session_id", lit(1).alias(count_column)
        )

    plaintext = union_all(
        select_occurrences(
            trainees.filter(is_plaintext_email("email")),
            strip("email"),
            "nb_trainee_rows",
        ),
        select_occurrences(
            feedbacks.filter(is_plaintext_email("stagiaire_email")),
            strip("stagiaire_email"),
            "nb_clear_feedbacks",
        ),
    ).withColumn("address", lower("spelling"))
    pseudonym_lookup = (
        plaintext.select("spelling")
        .distinct()
        .select(
            lower("spelling").alias("address"),
            pseudonym("spelling").alias("stagiaire_email"),
        )
    )
    linked = (
        feedbacks.filter(may_be_pseudonym("stagiaire_email"))
        .groupBy("stagiaire_email", "session_id")
        .agg(count("*").alias("nb_linked_feedbacks"))
        .join(pseudonym_lookup.distinct(), "stagiaire_email")
    )
    count_columns = ["nb_trainee_rows", "nb_clear_feedbacks", "nb_linked_feedbacks"]
    return (
        union_all(plaintext, linked)
        .groupBy("address")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            count_distinct("session_id").alias("nb_sessions"),
        )
        .select("address", *map(count_or_zero, count_columns), "nb_sessions")
    )


def resolve_identities(
    trainees: DataFrame, sessions: DataFrame, counted: bool = True
) -> DataFrame:
    """Map each enrolment to `person_id`, the person's lowest enrolment id. If `counted`, add their `nb_enrolments`.

    Enrolments are matched transitively on first name and email, or on full name and employer. Each is linked
    to the lowest id sharing a match key, which avoids a pairwise join. Only those lowest ids become nodes in
    the connected components search, with edges where one enrolment links to several of them.
    """
    employers = sessions.select(col("id").alias("session_id"), "client_id")
    # Normalise before the join, since both passes over the match keys reuse its shuffle.
    normalised = trainees.select(
        "id",
        "session_id",
        *(
            normalise_text(column).alias(column)
            for column in ("prenom", "nom", "email")
        ),
    )
    enrolments = normalised.join(employers, "session_id", "left")
    email_key = struct(
        when(is_plaintext_email("email"), col("email")).alias("clue"),
        lit(None).cast("bigint").alias("employer"),
    )
    employer_key = struct(
        when(isnotnull("client_id"), col("nom")).alias("clue"),
        col("client_id").alias("employer"),
    )
    match_keys = enrolments.select(
        "id", "prenom", inline(array(email_key, employer_key))
    ).dropna(subset=["prenom", "clue"])
    aggregates = {"first_id": (F.min, col("id")), "nb_holders": (count, lit(1))}
    links = with_group_aggregates(
        match_keys, ["prenom", "clue", "employer"], spread_by=["id"], **aggregates
    )
    person_ids = _assign_person_ids(links.filter("nb_holders > 1 AND id IS NOT NULL"))
    columns = [coalesce("person_id", "id").alias("person_id")]
    if counted:
        person_ids = with_group_aggregates(
            stage(person_ids), ["person_id"], spread_by=["id"], size=(count, lit(1))
        )
        columns.append(coalesce("size", lit(1)).alias("nb_enrolments"))
    return trainees.select("id").join(person_ids, "id", "left").select("id", *columns)


def _assign_person_ids(links: DataFrame) -> DataFrame:
    """Derive the `person_id` of each `id` from the `first_id` of each of its shared match keys."""
    enrolments = stage(
        links.groupBy("id").agg(collect_set("first_id").alias("first_ids"))
    )
    enrolments = enrolments.withColumn("node", array_min("first_ids"))
    edges = (
        enrolments.selectExpr("node AS a", "explode(first_ids) AS b")
        .filter("a != b")
        .distinct()
    )
    with_components = enrolments.join(connected_components(edges), "node", "left")
    return with_components.select(
        "id", coalesce("component", "node").alias("person_id")
    )
