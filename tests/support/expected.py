"""Expected results for entry points that have no SQL reference. Each function is named after its entry point."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import combinations, groupby

from tests.support import by_hand as hand
from tests.support.by_hand import TODAY, ids, natural_key, omit, pick

STORED_TABLE_NAMES = (
    "db_clients",
    "db_sessions",
    "db_stagiaires",
    "db_feedbacks",
    "db_contrats",
)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def ingest_sessions(data):
    hand.load_api(data, check_sirets=False)
    return data["db_sessions"]


def ingest_clients(data):
    hand.load_api(data)
    return data["db_clients"]


def ingest_stagiaires(data):
    hand.load_api(data)
    return data["db_stagiaires"]


def load_contrats(data):
    hand.load_contracts(data)
    return data["db_contrats"]


def ingest_feedbacks(data):
    hand.upsert_feedback(data, hand.get_valid_csv_records(data))
    return data["db_feedbacks"]


def _with_stored_ids(data, records):
    stored_ids = ids(data, "db_feedbacks")
    hand.upsert_feedback(data, records)
    return [
        omit(row, "id", "created_at")
        | {"stored_id": row["id"] if row["id"] in stored_ids else None}
        for row in data["db_feedbacks"]
    ]


def ingest_feedbacks_with_retention(data):
    def get_dedup_key(row):
        return tuple(row[name] for name in hand.CSV_COLUMNS)

    data["db_feedbacks"] = [hand.treated(row) for row in data["db_feedbacks"]]
    seen = set(map(get_dedup_key, data["db_feedbacks"]))
    records = []
    for record in map(hand.treated, hand.get_valid_csv_records(data)):
        if record["stagiaire_email"] is not None or get_dedup_key(record) not in seen:
            records.append(record)
            seen.add(get_dedup_key(record))
    return _with_stored_ids(data, records)


def resume_feedback_load(data):
    late_run_ids = {
        row["run_id"]
        for row in data["feedback_files"]
        if row["received_at"] >= datetime(2026, 3, 2)
    }
    rejected_run_ids = hand.get_rejected_csv_run_ids(data)
    records = hand.get_valid_csv_records(data)
    row_count = len(data["db_feedbacks"])
    written = group_by(records, "run_id")
    inserted = group_by(hand.upsert_feedback(data, records), "run_id")
    invocation = 1
    for run_id in sorted({row["run_id"] for row in data["feedback_files"]}):
        invocation = 2 if run_id in late_run_ids else invocation
        row_count += len(inserted[run_id])
        yield dict(
            run_id=run_id,
            invocation=invocation,
            loaded=run_id not in rejected_run_ids,
            nb_written=len(written[run_id]),
            nb_rows_after=row_count,
        )


def _summarise_sessions(data):
    client_names = {row["id"]: row["raison_sociale"] for row in data["db_clients"]}
    trainees, feedbacks, contracts = (
        group_by(data[name], "session_id") for name in STORED_TABLE_NAMES[2:]
    )
    for session in data["db_sessions"]:
        session_id = session["id"]
        yield dict(
            session_id=session_id,
            code=session["code"],
            client=client_names.get(session["client_id"]),
            nb_stagiaires=len(trainees[session_id]),
            nb_trainee_emails=sum(
                row["email"] is not None for row in trainees[session_id]
            ),
            nb_feedbacks=len(feedbacks[session_id]),
            nb_comments=sum(
                row["commentaire"] is not None for row in feedbacks[session_id]
            ),
            nb_clear_emails=sum(
                "@" in (row["stagiaire_email"] or "") for row in feedbacks[session_id]
            ),
            nb_contrats=len(contracts[session_id]),
            montant_total_ht=sum(row["montant_ht"] for row in contracts[session_id]),
        )


def full_refresh(data):
    hand.refresh(data)
    return _summarise_sessions(data)


def first_load(data):
    return full_refresh(data | {name: [] for name in STORED_TABLE_NAMES})


def replay_run_history(data, as_of=TODAY):
    files_by_day = defaultdict(lambda: defaultdict(list))
    feed_groups = [
        ("session_responses", "trainee_pages"),
        ("feedback_files",),
        ("contract_files",),
    ]
    for feeds in feed_groups:
        runs = group_by((row for feed in feeds for row in data[feed]), "run_id")
        arrival_dates = {
            run_id: max(row["received_at"] for row in files).date()
            for run_id, files in runs.items()
        }
        for feed in feeds:
            for row in data[feed]:
                files_by_day[arrival_dates[row["run_id"]]][feed].append(row)
    day = min([*files_by_day, as_of])
    while day <= as_of:
        data.update(
            {feed: files_by_day[day][feed] for feeds in feed_groups for feed in feeds}
        )
        hand.refresh(data, datetime.combine(day, time()))
        day += timedelta(1)
    return _summarise_sessions(data)


def active_contracts_after_load(data):
    def group_active_contracts_by_client_name():
        client_names = {row["id"]: row["raison_sociale"] for row in data["db_clients"]}
        active = (
            row
            for row in data["db_contrats"]
            if row["statut"] == "actif" and row["client_id"] in client_names
        )
        return group_by(active, lambda row: client_names[row["client_id"]])

    before = group_active_contracts_by_client_name()
    hand.load_api(data)
    hand.load_contracts(data)
    after = group_active_contracts_by_client_name()
    for name in {*before, *after}:
        summary = {"raison_sociale": name}
        for suffix, rows in (("before", before[name]), ("after", after[name])):
            summary |= {
                f"nb_{suffix}": len(rows),
                f"montant_{suffix}": sum(row["montant_ht"] for row in rows),
            }
        yield summary


def copy_stored_tables(data):
    for table in STORED_TABLE_NAMES:
        for column in data[table][0]:
            values = [row[column] for row in data[table]]
            max_length = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            counts = dict(
                nb_rows=len(values),
                nb_nulls=values.count(None),
                nb_distinct=len(set(values) - {None}),
            )
            yield dict(
                table_name=table, column_name=column, max_length=max_length, **counts
            )


def scan_feedback_records(data):
    return [record for file in hand.parse_csv_exports(data) for record in file.raw]


def validate_feedbacks(data):
    for file in hand.parse_csv_exports(data):
        errors = {reject["record_no"]: reject["errors"] for reject in file.rejects}
        for raw in file.raw:
            rating = hand.integer(raw["note_globale"])
            yield pick(raw, "run_id", "file_name", "record_no") | dict(
                session_id=hand.integer(raw["session_id"]),
                stagiaire_email=(raw["stagiaire_email"] or "").strip() or None,
                date_saisie=hand.day(raw["date_saisie"]),
                note_globale=(
                    rating
                    if rating is not None and -(2**31) <= rating < 2**31
                    else None
                ),
                commentaire=(raw["commentaire"] or "").strip() or None,
                errors=errors.get(raw["record_no"]),
            )


def scan_json_envelope(data):
    return [
        omit(entry, "page_no")
        for file in hand.parse_session_responses(data)
        for entry in file.entries
    ]


def scan_json_array(data):
    return [
        omit(entry, "page_no")
        for file in hand.contract_files(data)
        for entry in file.entries
    ]


def scan_paged_json(data):
    return [
        omit(entry, "prenom", "nom", "email")
        for page in hand.iter_consumed_pages(data)
        for entry in page.entries
    ]


def check_client_sirets(data):
    stored_ids = ids(data, "db_clients")
    ids_by_siret = {row["siret"]: row["id"] for row in data["db_clients"]}
    for client_id, records in group_by(
        (r for file in hand.parse_session_responses(data) for r in file.records),
        "client_id",
    ).items():
        siret = "FR" + str(client_id).zfill(11)
        error = (
            "too_long"
            if len(siret) > 14
            else "taken" if siret in ids_by_siret else None
        )
        if client_id not in stored_ids:
            yield dict(
                client_id=client_id,
                first_run_id=records[0]["run_id"],
                siret=siret,
                fault=error,
                holder_id=ids_by_siret.get(siret),
            )


def feedback_rejects(data):
    return [reject for file in hand.parse_csv_exports(data) for reject in file.rejects]


def validate_sessions(data):
    return [
        error | {"run_id": file.run_id}
        for file in hand.parse_session_responses(data)
        for error in file.faults
    ]


def validate_contrats(data):
    return [
        error | {"run_id": file.run_id}
        for file in hand.contract_files(data)
        for error in file.faults
    ]


def validate_stagiaires(data):
    return [
        error | pick(page.row, "run_id", "page_no")
        for page in hand.iter_consumed_pages(data)
        for error in page.faults
    ]


def stage_trainee_records(data):
    return [record for run in hand.api_runs(data).values() for record in run.trainees()]


def check_foreign_keys(data):
    runs = hand.api_runs(data)
    session_ids = ids(data, "db_sessions")
    client_ids = ids(data, "db_clients")
    incoming_sessions = [record for run in runs.values() for record in run.sessions]
    run_session_keys = {
        (record["run_id"], record["id"]) for record in incoming_sessions
    }
    trainees = [
        r
        for run in runs.values()
        for r in run.trainees()
        if (r["run_id"], r["session_id"]) not in run_session_keys
    ]
    contracts = [
        record for file in hand.contract_files(data) for record in file.records
    ]
    feedbacks = [
        record for file in hand.parse_csv_exports(data) for record in file.records
    ]
    for child_table, records, column, stored_ids, source_column in [
        ("stagiaires", trainees, "session_id", session_ids, "id"),
        ("feedbacks", feedbacks, "session_id", session_ids, "id"),
        ("contrats", contracts, "session_id", session_ids, "id"),
        ("contrats", contracts, "client_id", client_ids, "client_id"),
    ]:
        incoming_ids = {record[source_column] for record in incoming_sessions}
        for (run_id, missing_id), count in Counter(
            (r["run_id"], r[column]) for r in records if r[column] not in stored_ids
        ).items():
            yield dict(
                relation=f"{child_table}.{column}",
                run_id=run_id,
                missing_id=missing_id,
                nb_records=count,
                pending=missing_id in incoming_ids,
            )


def check_session_codes(data):
    ids_by_code = hand.get_session_ids_by_code(data)
    stored_codes = {row["code"] for row in data["db_sessions"]}
    for record in (
        record for file in hand.parse_session_responses(data) for record in file.records
    ):
        if ids_by_code[record["code"]] != record["id"]:
            owner = dict(
                owner_id=ids_by_code[record["code"]],
                owner_stored=record["code"] in stored_codes,
            )
            yield pick(record, "run_id", "position", "code") | owner | {
                "session_id": record["id"]
            }


def api_run_counts(data):
    for run_id, run in hand.api_runs(data).items():
        sessions, trainees = (
            (run.sessions, run.trainees()) if run.outcome == "loaded" else ([], [])
        )
        counts = dict(
            nb_clients=len(group_by(sessions, "client_id")),
            nb_sessions=len(sessions),
            nb_stagiaires=len(trainees),
        )
        yield dict(run_id=run_id, outcome=run.outcome, **counts)


def feedback_file_counts(data):
    rejected_run_ids = hand.get_rejected_csv_run_ids(data)
    insert_counts = Counter(
        (r["run_id"], r["source_csv"])
        for r in hand.upsert_feedback(data, hand.get_valid_csv_records(data))
    )
    for file in hand.parse_csv_exports(data):
        loaded = file.run_id not in rejected_run_ids
        inserted = insert_counts[file.run_id, file.row["file_name"]]
        counts = dict(
            nb_read=len(file.raw), nb_skipped=len(file.rejects), nb_inserted=inserted
        )
        updated = len(file.records) - inserted if loaded else 0
        yield pick(file.row, "run_id", "file_name") | counts | dict(
            loaded=loaded, nb_updated=updated
        )


def session_change_log(data):
    latest_by_id = {row["id"]: row for row in data["db_sessions"]}
    for record in (
        record
        for run in hand.get_loaded_api_runs(data).values()
        for record in run.sessions
    ):
        record_key = pick(record, "run_id", "position") | {"session_id": record["id"]}
        previous = latest_by_id.get(record["id"])
        latest_by_id[record["id"]] = record
        if previous is None:
            yield record_key | dict(
                field="id", old_value=None, new_value=str(record["id"])
            )
            continue
        for name in hand.SESSION_COLUMNS:
            if previous[name] != record[name]:
                yield record_key | dict(
                    field=name,
                    old_value=str(previous[name]),
                    new_value=str(record[name]),
                )


def client_name_history(data):
    names_by_client = defaultdict(
        dict, {row["id"]: {None: row["raison_sociale"]} for row in data["db_clients"]}
    )
    for run_id, run in hand.get_loaded_api_runs(data).items():
        for record in run.sessions:
            names_by_client[record["client_id"]][run_id] = record[
                "client_raison_sociale"
            ]
    for client_id, names_by_run in names_by_client.items():
        start_run_ids = [
            next(run_ids) for _, run_ids in groupby(names_by_run, names_by_run.get)
        ]
        for version, (start, end) in enumerate(
            zip(start_run_ids, [*start_run_ids[1:], None]), 1
        ):
            yield dict(
                client_id=client_id,
                version=version,
                raison_sociale=names_by_run[start],
                from_run_id=start,
                to_run_id=end,
            )


def contract_status_changes(data):
    stored = defaultdict(
        lambda: dict(statut=None, montant_ht=0),
        {row["id"]: row for row in data["db_contrats"]},
    )
    latest = {record["id"]: record for record in hand.iter_valid_contract_records(data)}
    for (old_status, new_status), contract_ids in group_by(
        latest, lambda id: (stored[id]["statut"], latest[id]["statut"])
    ).items():
        before, after = (
            [contracts[id]["montant_ht"] for id in contract_ids]
            for contracts in (stored, latest)
        )
        repriced = (
            0 if old_status is None else sum(a != b for a, b in zip(before, after))
        )
        totals = dict(montant_before=sum(before), montant_after=sum(after))
        yield dict(
            old_statut=old_status,
            new_statut=new_status,
            nb_contrats=len(contract_ids),
            nb_repriced=repriced,
            **totals,
        )


def roster_reconciliation(data):
    runs = hand.get_loaded_api_runs(data)
    rosters = group_by(data["db_stagiaires"], "session_id")
    for session_id, run_id in {
        record["id"]: run_id for run_id, run in runs.items() for record in run.sessions
    }.items():
        session_by_trainee = {
            record["id"]: record["session_id"] for record in runs[run_id].trainees()
        }
        listed = {
            trainee
            for trainee, session in session_by_trainee.items()
            if session == session_id
        }
        stored = {row["id"] for row in rosters[session_id]}
        ids_by_metric = dict(
            nb_listed=listed,
            nb_stored=stored,
            nb_unlisted=stored - listed,
            nb_new=listed - stored,
        )
        yield dict(session_id=session_id, run_id=run_id) | {
            name: len(trainee_ids) for name, trainee_ids in ids_by_metric.items()
        }


def forbidden_field_audit(data):
    occurrences_by_field = defaultdict(list)
    for page in hand.pages(data):
        for item in page.items:
            for name, value in (
                omit(item, *hand.TRAINEE_RULES).items()
                if isinstance(item, dict)
                else ()
            ):
                occurrences_by_field[name].append((page.run_id, value is not None))
    for name, occurrences in occurrences_by_field.items():
        run_ids, non_null_flags = zip(*occurrences)
        counts = dict(
            nb_records=len(occurrences),
            nb_filled=sum(non_null_flags),
            nb_runs=len(set(run_ids)),
        )
        yield dict(
            field=name, first_run_id=min(run_ids), last_run_id=max(run_ids), **counts
        )


def reload_retention_conflicts(data):
    stored_by_key = group_by(data["db_feedbacks"], natural_key)
    run_ids_by_conflict = defaultdict(list)
    for record in hand.get_valid_csv_records(data):
        session_id, email, day = natural_key(record)
        for row in (
            stored_by_key[session_id, hand.pseudonym(email), day]
            if "@" in (email or "")
            else ()
        ):
            run_ids_by_conflict[row["id"], "email"].append(record["run_id"])
        for row in (
            stored_by_key[session_id, email, day]
            if email and record["commentaire"]
            else ()
        ):
            if row["commentaire"] is None and (TODAY - day).days > 30:
                run_ids_by_conflict[row["id"], "comment"].append(record["run_id"])
    return [
        dict(
            feedback_id=feedback_id,
            kind=kind,
            nb_records=len(run_ids),
            last_run_id=max(run_ids),
        )
        for (feedback_id, kind), run_ids in run_ids_by_conflict.items()
    ]


def follow_cursor_chains(data):
    for run_id, pages in group_by(hand.pages(data), lambda page: page.run_id).items():
        pages_by_cursor = group_by(pages, lambda page: page.row["request_cursor"])
        successors = {
            page: pages_by_cursor[page.next_cursor]
            for page in pages
            if isinstance(page.next_cursor, str) and page.next_cursor
        }
        hops, frontier, distance = {}, set(pages_by_cursor[None]), 0
        while frontier:
            hops |= dict.fromkeys(frontier, distance)
            frontier, distance = {
                next_page for page in frontier for next_page in successors.get(page, ())
            } - set(hops), distance + 1
        for page in pages:
            yield dict(
                run_id=run_id,
                page_no=page.page_no,
                hops=hops.get(page),
                dangling=successors.get(page) == [],
            )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def trainee_identity_groups(data):
    client_by_session = {row["id"]: row["client_id"] for row in data["db_sessions"]}
    ids_by_match_key = defaultdict(list)
    for row in data["db_stagiaires"]:
        first_name, last_name, email = (
            (row[name] or "").strip().lower() for name in ("prenom", "nom", "email")
        )
        if first_name and "@" in email:
            ids_by_match_key[first_name, email].append(row["id"])
        if first_name and last_name and row["session_id"] in client_by_session:
            ids_by_match_key[
                first_name, last_name, client_by_session[row["session_id"]]
            ].append(row["id"])
    components = find_connected_components(
        ids(data, "db_stagiaires"),
        (
            pair
            for group in ids_by_match_key.values()
            for pair in combinations(group, 2)
        ),
    )
    return [
        dict(id=id, person_id=min(component), nb_enrolments=len(component))
        for id, component in components.items()
    ]


def erase_data_subject(data):
    def normalise_email(email):
        return email.strip().lower() if "@" in (email or "") else None

    person_by_trainee = {
        row["id"]: row["person_id"] for row in trainee_identity_groups(data)
    }
    enrolments = group_by(
        data["db_stagiaires"], lambda row: person_by_trainee[row["id"]]
    )
    persons_by_email = defaultdict(set)
    for row in data["db_stagiaires"]:
        persons_by_email[normalise_email(row["email"])].add(
            person_by_trainee[row["id"]]
        )
    feedbacks_by_author = group_by(
        data["db_feedbacks"],
        lambda row: normalise_email(row["stagiaire_email"]) or row["stagiaire_email"],
    )
    emails = {row["email"] for row in data["db_stagiaires"]} | {
        row["stagiaire_email"] for row in data["db_feedbacks"]
    }
    variants_by_email = group_by(emails, normalise_email)
    for request in data["privacy_requests"]:
        request_email = normalise_email(request["address"])
        if (
            request["kind"] not in ("erase", "export")
            or not request_email
            or len(persons_by_email[request_email]) > 1
        ):
            continue
        trainees = [
            row
            for person_id in persons_by_email[request_email]
            for row in enrolments[person_id]
        ]
        addresses = {request_email} | {
            address
            for row in trainees
            if (address := normalise_email(row["email"]))
            and len(persons_by_email[address]) == 1
        }
        variants = {
            request["address"],
            *addresses,
            *(email for address in addresses for email in variants_by_email[address]),
        }
        pseudonyms = {hand.pseudonym(email.strip()) for email in variants}
        feedbacks = [
            row
            for author in addresses | pseudonyms
            for row in feedbacks_by_author[author]
        ]
        for table, matched_rows in dict(
            db_stagiaires=trainees, db_feedbacks=feedbacks
        ).items():
            yield from (
                pick(request, "request_id", "kind")
                | dict(table_name=table, id=row["id"])
                for row in matched_rows
            )


def redact_landing_files(data):
    def summarise_file(source, file, name, nb_dropped, emails, comments=()):
        pii_counts = dict(
            nb_clear_emails=sum("@" in (email or "") for email in emails),
            nb_comments=sum(map(bool, comments)),
        )
        file_key = dict(source=source, run_id=file.run_id, file=name)
        return (
            file_key
            | dict(nb_kept=len(file.records), nb_dropped=nb_dropped)
            | pii_counts
        )

    active_session_keys = {
        (r["run_id"], r["id"])
        for file in hand.parse_session_responses(data)
        for r in file.records
        if r["date_fin"] >= TODAY
    }
    for page in hand.pages(data):
        emails = [
            record["email"]
            for record in page.records
            if (page.run_id, record["session_id"]) in active_session_keys
        ]
        yield summarise_file(
            "trainee_pages",
            page,
            str(page.page_no),
            len(page.items) - len(page.records),
            emails,
        )
    for file in hand.parse_csv_exports(data):
        values = (
            [hand.treated(r)[name] for r in file.records]
            for name in ("stagiaire_email", "commentaire")
        )
        yield summarise_file(
            "feedback_files", file, file.row["file_name"], len(file.rejects), *values
        )


def client_billing_groups(data):
    client_ids = ids(data, "db_clients")
    client_by_session = {row["id"]: row["client_id"] for row in data["db_sessions"]}
    active_amounts = Counter()
    for row in data["db_contrats"]:
        active_amounts[row["client_id"]] += (
            row["montant_ht"] if row["statut"] == "actif" else 0
        )
    edges = [
        (row["client_id"], client_by_session.get(row["session_id"]))
        for row in data["db_contrats"]
    ]
    for client_id, group in find_connected_components(
        client_ids, filter(client_ids.issuperset, edges)
    ).items():
        yield dict(
            client_id=client_id,
            group_id=min(group),
            nb_clients=len(group),
            group_actif_ht=sum(active_amounts[member] for member in group),
        )


def stream_ingest_feedbacks(data):
    session_ids = ids(data, "db_sessions")
    return _with_stored_ids(
        data,
        [
            r
            for file in hand.parse_csv_exports(data)
            for r in file.records
            if hand.satisfies_feedback_constraints(r, session_ids)
        ],
    )


def stream_load_contrats(data):
    last_run_ids = {
        record["id"]: record["run_id"]
        for record in hand.iter_valid_contract_records(data)
    }
    return [
        omit(row, "created_at") | {"last_run_id": last_run_ids.get(row["id"])}
        for row in load_contrats(data)
    ]


def stream_session_headcounts(data):
    records = [
        *data["db_stagiaires"],
        *(record for page in hand.pages(data) for record in page.records),
    ]
    capacities = {row["id"]: row["places_max"] for row in data["db_sessions"]}
    for session_id, count in Counter(
        {record["id"]: record["session_id"] for record in records}.values()
    ).items():
        overbooked = (
            count > capacities[session_id] if session_id in capacities else None
        )
        yield dict(
            session_id=session_id,
            nb_stagiaires=count,
            places_max=capacities.get(session_id),
            overbooked=overbooked,
        )


def stream_run_completeness(data):
    for run_id, pages in group_by(
        hand.iter_consumed_pages(data), lambda page: page.run_id
    ).items():
        final_page = pages[-1].page_no if pages[-1].final else None
        complete = final_page is not None and {
            page.page_no for page in pages if page.readable
        } >= set(range(1, final_page + 1))
        completed_at = (
            max(page.row["received_at"] for page in pages) if complete else None
        )
        counts = dict(
            nb_pages=len(pages), nb_items=sum(len(page.items) for page in pages)
        )
        yield dict(
            run_id=run_id,
            final_page=final_page,
            complete=complete,
            completed_at=completed_at,
            **counts,
        )


def stream_contracts_awaiting_session(data):
    stored_ids = ids(data, "db_sessions")
    arrival_times = defaultdict(list)
    for file in hand.parse_session_responses(data):
        for record in file.records:
            arrival_times[record["id"]].append(file.row["received_at"])
    for file in hand.contract_files(data):
        for record in file.records:
            if record["session_id"] not in stored_ids:
                seen_at = min(arrival_times[record["session_id"]], default=None)
                timestamps = dict(
                    session_seen_at=seen_at,
                    released_at=seen_at and max(seen_at, file.row["received_at"]),
                )
                yield pick(record, "run_id", "position", "session_id") | timestamps | {
                    "contract_id": record["id"]
                }


def stream_reject_rates(data):
    for day, files in group_by(
        hand.parse_csv_exports(data), lambda file: file.row["received_at"].date()
    ).items():
        nb_read = sum(len(file.raw) for file in files)
        nb_rejected = sum(len(file.rejects) for file in files)
        counts = dict(
            nb_files=len(files),
            nb_failed_files=sum(file.row["body"] is None for file in files),
        )
        yield dict(
            day=day,
            nb_records=nb_read,
            nb_rejected=nb_rejected,
            reject_rate=nb_rejected / nb_read if nb_read else None,
            **counts,
        )
