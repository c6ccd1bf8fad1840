"""Tests that evaluate models on held-out data, independently of the metrics the jobs record."""

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from cursus.learning import (
    amounts,
    bayes,
    comments,
    forecast,
    headcount,
    identifying,
    recommendations,
)
from cursus.learning.common import DEFAULT_CUTOFF, load_model
from cursus.model import CONTRACTS, SESSIONS, TRAINEES
from cursus.queries import learning
from cursus.sources.scratch import job_scope
from cursus.sources.warehouse import Warehouse
from tests.support import labelled_comments, rows
from tests.support.by_hand import TODAY
from tests.support.tables import (
    assert_expected_columns,
    assert_same_rows,
    read_tables,
    collect_rows,
    write_tables,
)


@pytest.fixture
def large(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture
def sessions(large) -> pd.DataFrame:
    raw_sessions, trainees = (
        pd.read_parquet(f"{large}/{name}.parquet")
        for name in ("db_sessions", "db_stagiaires")
    )
    return raw_sessions.assign(
        course=raw_sessions.code.str.split("-").str[0],
        headcount=raw_sessions.id.map(trainees.session_id.value_counts()).fillna(0),
    )


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs an entry point, checks its schema and returns (pandas DataFrame, warehouse)."""

    def run_entry_point(entry_point, data_dir):
        result_df = entry_point(spark, data_dir, output=str(tmp_path / "out"))
        assert_expected_columns(entry_point.__name__, result_df)
        return pd.DataFrame(collect_rows(result_df)), Warehouse(
            spark, str(tmp_path / "out")
        )

    return run_entry_point


def exact_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_low_rating_model_meets_auc_target_and_scores_edge_cases_after_reload(
    spark, run, sample
):
    scores, warehouse = run(learning.predict_low_rating, sample)
    auc = exact_auc(scores.score, scores.is_low)
    assert len(scores) > 1000 and auc >= 0.8
    assert warehouse.last_step.figures["auc"] == pytest.approx(auc, abs=0.02)
    texts = ["", "👍", "inconnu", "pesante " * 5000, "pesante " * 5000]
    unseen_df = spark.createDataFrame(enumerate(texts), "id long, commentaire string")
    actual = dict(
        bayes.score(
            warehouse.read(comments.LOW_RATING_MODEL),
            unseen_df,
            comments.sentiment_terms(),
        ).collect()
    )
    assert 0 < actual[0] == actual[1] == actual[2] < actual[3] == actual[4] < 1


def test_flags_comments_with_unknown_names_or_personal_descriptions(spark, run, sample):
    flags, warehouse = run(learning.detect_identifying_comments, sample)
    texts = (
        pd.read_parquet(f"{sample}/db_feedbacks.parquet")
        .set_index("id")
        .commentaire.dropna()
    )
    held_out = flags[flags.held_out]
    model_only_flags = flags[flags.flagged & flags.rule.isna()]
    assert sorted(flags.id) == sorted(texts.index)
    assert exact_auc(held_out.score, held_out.rule.notna()) >= 0.95
    assert (
        len(model_only_flags)
        == warehouse.last_step.figures["flagged_beyond_rules"]
        > 10
    )
    assert (
        texts[model_only_flags.id]
        .str.contains("merci à|binôme avec|a dû partir", case=False)
        .mean()
        >= 0.7
    )

    unseen = labelled_comments.IDENTIFYING + labelled_comments.NON_IDENTIFYING
    features_df = identifying.extract_comment_features(
        spark.createDataFrame(enumerate(unseen), "id long, commentaire string")
    )
    with job_scope(spark):
        scores = identifying.score(
            warehouse.read(identifying.MODEL), features_df, warehouse.read(TRAINEES)
        ).collect()
    flagged = {
        unseen[row.id] for row in scores if row.score >= identifying.FLAG_THRESHOLD
    }
    true_positives = flagged & set(labelled_comments.IDENTIFYING)
    assert len(true_positives) >= 0.85 * len(flagged) and len(
        true_positives
    ) >= 0.75 * len(labelled_comments.IDENTIFYING)
    assert unseen[0] in flagged and labelled_comments.NON_IDENTIFYING[0] not in flagged


def test_headcount_model_beats_median_baseline(run, large, sessions):
    predictions, warehouse = run(learning.predict_session_headcount, large)
    eval_set = sessions[sessions.date_debut <= TODAY].merge(
        predictions, left_on="id", right_on="session_id"
    )
    mae = (eval_set.headcount - eval_set.predicted).abs().mean()
    baseline_mae = (
        (
            eval_set.headcount
            - sessions[sessions.date_debut < DEFAULT_CUTOFF].headcount.median()
        )
        .abs()
        .mean()
    )
    assert (
        len(predictions) == (sessions.date_debut >= DEFAULT_CUTOFF).sum()
        and (predictions.predicted >= 0).all()
    )
    assert (
        eval_set.headcount == eval_set.nb_stagiaires
    ).all() and mae <= 0.8 * baseline_mae
    assert warehouse.last_step.figures == pytest.approx(
        dict(
            sessions_evaluated=len(eval_set),
            mean_error=mae,
            baseline_mean_error=baseline_mae,
        )
    )
    rescored_df = headcount.predict(
        load_model(warehouse, headcount.MODEL), warehouse.read(SESSIONS)
    )
    assert rescored_df.where(
        rescored_df.id == int(eval_set.id[0])
    ).first().predicted == pytest.approx(eval_set.predicted[0])


def test_amount_model_is_robust_to_data_entry_errors(run, sample):
    estimates, warehouse = run(learning.estimate_contract_amount, sample)
    median_error = (
        (estimates.expected_ht / estimates.montant_ht.astype(float) - 1).abs().median()
    )
    assert (
        len(estimates) >= 300
        and (estimates.expected_ht > 0).all()
        and median_error <= 0.25
    )
    assert warehouse.last_step.figures["median_error"] == pytest.approx(
        median_error, abs=0.01
    )
    rescored_df = amounts.predict_amounts(
        load_model(warehouse, amounts.MODEL),
        amounts.get_priced_contracts(*warehouse.read_all(CONTRACTS, SESSIONS)),
    )
    assert rescored_df.where(
        rescored_df.id == int(estimates.contract_id[0])
    ).first().expected_ht == pytest.approx(estimates.expected_ht[0])


def test_amount_model_handles_thousands_of_courses(spark):
    contracts_df = spark.range(10_000, numPartitions=2).selectExpr(
        "concat(id % 5000, '-', id) AS code",
        "100 * pow(3, id % 5) AS montant_ht",
        "7 + id % 3 AS duree_heures",
        "date_add(DATE'2025-01-01', int(id % 7)) AS date_signature",
    )
    estimates_df = amounts.predict_amounts(amounts.fit(contracts_df), contracts_df)
    assert estimates_df.where("abs(expected_ht / montant_ht - 1) > 0.1").isEmpty()


def test_headcount_model_learns_consistent_overbooking_and_ignores_outlier(spark):
    sessions_df = spark.range(200).selectExpr(
        "concat(id % 4, '-', id) AS code",
        "CASE WHEN id % 4 = 0 THEN 50 WHEN id = 1 THEN 9000 ELSE 7 + id % 3 END AS nb_stagiaires",
        "10 AS places_max",
        "7 AS duree_heures",
        "DATE'2025-01-01' AS date_debut",
    )
    predicted = dict(
        headcount.predict(headcount.fit(sessions_df), sessions_df)
        .select("code", "predicted")
        .collect()
    )
    assert [predicted["0-0"], predicted["1-5"]] == pytest.approx([50, 8], rel=0.1)


def test_recommendations_exclude_booked_courses_and_beat_popularity_baseline(
    run, large, sessions
):
    recommended, warehouse = run(learning.recommend_courses, large)
    train = sessions[sessions.date_debut < DEFAULT_CUTOFF]
    held_out = sessions[sessions.date_debut >= DEFAULT_CUTOFF]
    train_by_client, held_out_by_client, recs_by_client = (
        table.groupby("client_id").course.agg(set)
        for table in (train, held_out, recommended)
    )
    popular_courses = (
        train.groupby("course")
        .client_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    metrics = dict(clients_evaluated=0, hits=0, baseline_hits=0)
    for client_id, booked in train_by_client.items():
        unbooked = [course for course in popular_courses if course not in booked]
        recs = recs_by_client.get(client_id, set())
        new_bookings = held_out_by_client.get(client_id, set()) & set(unbooked)
        assert recs <= set(unbooked) and len(recs) == min(5, len(unbooked))
        metrics["clients_evaluated"] += bool(new_bookings)
        metrics["hits"] += bool(new_bookings & recs)
        metrics["baseline_hits"] += bool(new_bookings & set(unbooked[:5]))
    assert metrics["hits"] >= 1.5 * metrics["baseline_hits"]
    assert warehouse.last_step.figures == metrics


def test_recommendations_rank_by_total_score_across_cohorts(spark, tmp_path):
    bookings = [(1, "A"), (1, "B")]
    for cohort, client_ids in {"A": range(2, 6), "B": range(6, 10)}.items():
        bookings += [
            (client_id, f"{cohort}{level}")
            for client_id in client_ids
            for level in ["", *range(8)]
        ]
        bookings += [(client_id, "SHARED") for client_id in client_ids[:3]]
    history = [
        rows.session(
            n, client_id=client_id, code=f"{course}-{n}", date_debut=date(2024, 1, 8)
        )
        for n, (client_id, course) in enumerate(bookings, 1)
    ]
    recommended_df = learning.recommend_courses(
        spark, write_tables(tmp_path, db_sessions=history)
    )
    recs = recommended_df.where("client_id = 1").orderBy("row_no").collect()
    assert [row.course for row in recs] == ["SHARED", "A0", "A1", "A2", "A3"]


@pytest.mark.parametrize("nb_clients", [300, 900])
def test_candidate_partition_size_stays_bounded_as_client_count_grows(
    spark, monkeypatch, nb_clients
):
    monkeypatch.setattr(recommendations, "OFFERS_PER_TASK", 1_000, raising=False)
    bookings_df = spark.range(0, 3 * nb_clients, 1, 1).selectExpr(
        "id div 3 AS client_id", "string(id % 20) AS course", "1 AS weight"
    )
    candidates = (
        recommendations.score_cohort_candidates(bookings_df)
        .selectExpr("client_id", "spark_partition_id() AS task")
        .toPandas()
    )
    assert candidates.task.value_counts().max() <= 2_000
    assert candidates.groupby("client_id").task.nunique().tolist() == [1] * nb_clients


def test_forecast_beats_seasonal_naive_baseline(run, large, sessions):
    forecasts, warehouse = run(learning.forecast_monthly_enrolments, large)
    monthly = sessions.groupby(
        ["course", sessions.date_debut.map(lambda day: day.replace(day=1))]
    ).headcount.sum()
    actual, last_year = (
        np.array(
            [
                monthly.get((row.course, row.month.replace(year=year)), 0)
                for row in forecasts.itertuples()
            ]
        )
        for year in (2025, 2024)
    )
    sse = ((forecasts.forecast - actual) ** 2).sum()
    baseline_sse = ((last_year - actual) ** 2).sum()
    assert (
        len(forecasts)
        == 6 * sessions[sessions.date_debut < DEFAULT_CUTOFF].course.nunique()
    )
    assert (
        (forecasts.actual == actual).all()
        and (forecasts.forecast >= 0).all()
        and sse <= 0.9 * baseline_sse
    )
    assert warehouse.last_step.figures == pytest.approx(
        dict(forecast_squared_error=sse, baseline_squared_error=baseline_sse)
    )


def test_forecast_preserves_large_constant_series_and_ignores_outlier(spark):
    months = [
        date(year, month, 1) for year in (2022, 2023, 2024) for month in range(1, 13)
    ]
    history = [
        (f"C{n}", month, 2 * month.month) for n in range(100) for month in months
    ]
    history += [("STEADY", month, 1000) for month in months] + [
        ("C0", months[-9], 50_000)
    ]
    history_df = spark.createDataFrame(
        history, "course string, month date, nb_stagiaires long"
    )
    forecasts = pd.DataFrame(
        collect_rows(forecast.forecast(history_df, date(2025, 1, 1)))
    ).sort_values("month")
    by_course = forecasts.groupby("course").forecast.agg(list)
    assert by_course["STEADY"] == pytest.approx([1000] * 6)
    assert by_course["C0"] == pytest.approx(by_course["C1"], rel=0.1)


@pytest.mark.parametrize("nb_trainees", [0, 3])
def test_forecast_handles_single_month_of_history(run, tmp_path, nb_trainees):
    only_session = rows.session(1, date_debut=date(2025, 6, 30))
    data_dir = write_tables(
        tmp_path,
        db_sessions=[only_session],
        db_stagiaires=[rows.trainee(id) for id in range(nb_trainees)],
    )
    forecasts, _ = run(learning.forecast_monthly_enrolments, data_dir)
    assert list(forecasts.forecast) == [nb_trainees] * 6


def test_segments_have_low_inertia_and_are_ordered_by_amount(run, sample):
    clients, warehouse = run(learning.segment_clients, sample)
    features = clients[["nb_sessions", "nb_stagiaires", "montant_total_ht"]].astype(
        float
    )
    scaled_features = np.log1p(features.clip(lower=0))
    scaled_features /= scaled_features.std(ddof=0)
    inertia = (
        (
            (
                scaled_features
                - scaled_features.groupby(clients.segment).transform("mean")
            )
            ** 2
        )
        .to_numpy()
        .sum()
    )
    mean_amounts = features.montant_total_ht.groupby(clients.segment).mean()
    assert inertia <= 0.2 * scaled_features.size and list(
        mean_amounts.sort_values().index
    ) == [1, 2, 3, 4, 5]
    for centroid in warehouse.read("segment_centres").collect():
        members = scaled_features[clients.segment == centroid.segment]
        assert centroid.nb_clients == len(members) and centroid.centre == pytest.approx(
            list(members.mean())
        )


def test_identical_clients_form_one_segment(run, tmp_path):
    clients, _ = run(
        learning.segment_clients,
        write_tables(tmp_path, db_clients=[rows.client(id) for id in range(7)]),
    )
    assert list(clients.segment) == [1] * 7


def test_themes_match_comment_topics_and_exclude_person_names(run, tmp_path):
    # The comments and the name are synthetic.
    examples = [
        (1, "Les repas arrivent froids. Merci Zéphyrine !", 1),
        (1, "Des repas délicieux", 5),
        (2, "Un portail lent", 2),
    ]
    feedbacks = [
        rows.feedback(id, session_id=session_id, commentaire=text, note_globale=rating)
        for id, (session_id, text, rating) in enumerate(examples * 10)
    ]
    courses = [rows.session(1, code="CUIS-1"), rows.session(2, code="WEB-2")]
    themes, _ = run(
        learning.comment_themes,
        write_tables(tmp_path, db_sessions=courses, db_feedbacks=feedbacks),
    )
    actual = {
        (row.course, row.theme): (row.nb_sentences, row.low_share, row.weight)
        for row in themes.itertuples()
    }
    assert actual == {
        ("CUIS", "repas"): (20, 0.5, 2 / 3),
        ("CUIS", "(other)"): (10, 1, 1 / 3),
        ("WEB", "portail"): (10, 1, 1),
    }
    assert "phyrine" not in themes.to_string()


def test_each_synthetic_topic_maps_to_one_theme_regardless_of_wording(run, tmp_path):
    # Synthetic vocabulary: eight words for each of 40 topics, plus filler phrases shared by all topics.
    rng = random.Random(1)
    topics = [
        ["".join(rng.choices("bcdfgklmnp", k=7)) for _ in range(8)] for _ in range(40)
    ]
    fillers = ["", "franchement", "somme faite", "honnêtement parlant"]
    feedbacks = [
        rows.feedback(
            id,
            session_id=id % 40,
            commentaire=" ".join([rng.choice(fillers), *rng.sample(topic_words, 3)]),
        )
        for id, topic_words in enumerate(topics * 100)
    ]
    courses = [rows.session(id, code=f"C{id}-1") for id in range(40)]
    themes, _ = run(
        learning.comment_themes,
        write_tables(tmp_path, db_sessions=courses, db_feedbacks=feedbacks),
    )
    assert len(themes) == themes.theme.nunique() == 40 and (themes.weight == 1).all()
    assert all(
        set(row.keywords.split(", ")) <= set(topics[int(row.course[1:])])
        for row in themes.itertuples()
    )


@pytest.mark.parametrize(
    ("entry_point", "truth"),
    [
        (learning.predict_low_rating, "is_low"),
        (learning.predict_session_headcount, "nb_stagiaires"),
        (learning.estimate_contract_amount, "montant_ht"),
        (learning.forecast_monthly_enrolments, "actual"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward, tmp_path, entry_point, truth
):
    data = read_tables(awkward)
    held_out_session_ids = {
        row["id"] for row in data["db_sessions"] if row["date_debut"] >= DEFAULT_CUTOFF
    }
    data["db_stagiaires"] = [
        row
        for row in data["db_stagiaires"]
        if row["session_id"] not in held_out_session_ids
    ]
    for row in data["db_feedbacks"]:
        if row["date_saisie"] >= DEFAULT_CUTOFF:
            row["note_globale"] = 6 - row["note_globale"]
    for row in data["db_contrats"]:
        if row["date_signature"] >= DEFAULT_CUTOFF and row["montant_ht"] > 0:
            row["montant_ht"] = Decimal(7)
    predictions = collect_rows(entry_point(spark, awkward).drop(truth))
    assert predictions and not pd.DataFrame(predictions).isna().any(axis=None)
    assert_same_rows(
        entry_point(spark, write_tables(tmp_path, **data)).drop(truth), predictions
    )


def test_empty_training_set_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no earlier comments"):
        learning.predict_low_rating(
            spark, write_tables(tmp_path, db_feedbacks=[rows.feedback(1)])
        )
