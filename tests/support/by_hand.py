"""Plain Python reference implementation of the loads and retention, processing one record at a time.

`data` maps each table name to its rows. The loads mutate it in place.
"""

import csv
import hashlib
import io
import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

NOW = datetime(2026, 3, 16, 6)
TODAY = NOW.date()

CSV_COLUMNS = (
    "session_id",
    "stagiaire_email",
    "date_saisie",
    "note_globale",
    "commentaire",
)
SESSION_COLUMNS = (
    "code",
    "titre",
    "client_id",
    "date_debut",
    "date_fin",
    "duree_heures",
    "places_max",
)


def pick(row, *names):
    return {name: row[name] for name in names}


def omit(row, *names):
    return {name: value for name, value in row.items() if name not in names}


def pseudonym(text):
    return hashlib.sha256(text.encode("utf-8")).digest()[:6].hex()


def deduplicate_deliveries(files):
    """Return landing rows deduplicated by run, page number and file name, in load order."""
    files_by_key = {
        (file["run_id"], file.get("page_no"), file.get("file_name")): file
        for file in files
    }
    return [files_by_key[key] for key in sorted(files_by_key)]


def integer(value):
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?[0-9]+(_[0-9]+)*(\.0+)?", value.strip()
    ):
        value = Decimal(value.strip())
    if isinstance(value, Decimal) and value == int(value) and -(2**63) <= value < 2**63:
        return int(value)
    return None


def day(value):
    date_match = isinstance(value, str) and re.fullmatch(
        r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:T00:00:00)?", value
    )
    try:
        return date(*map(int, date_match.groups())) if date_match else None
    except ValueError:
        return None


def amount(value):
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value):
        value = Decimal(value)
    return (
        (value * 100).to_integral_value(ROUND_HALF_UP) / 100
        if isinstance(value, Decimal)
        else None
    )


def text(max_length, min_length=0):
    return (
        lambda value: value if isinstance(value, str) else None
    ), lambda value: min_length <= len(value) <= max_length


INTEGER = (integer, lambda _: True)
DAY = (day, lambda _: True)
POSITIVE = (integer, lambda number: 1 <= number < 2**31)
SESSION_RULES = dict(
    id=INTEGER,
    code=text(64, 3),
    titre=text(255),
    client_id=INTEGER,
    client_raison_sociale=text(255),
    date_debut=DAY,
    date_fin=DAY,
    duree_heures=POSITIVE,
    places_max=POSITIVE,
)
TRAINEE_RULES = dict(
    id=INTEGER, session_id=INTEGER, prenom=text(128), nom=text(128), email=text(255)
)
CONTRACT_RULES = dict(
    id=INTEGER,
    client_id=INTEGER,
    session_id=INTEGER,
    statut=text(16),
    montant_ht=(amount, lambda value: abs(value) < 10**10),
    date_signature=DAY,
)


class JsonFile:
    """A parsed JSON landing file: raw `items`, typed `entries`, valid `records` and validation errors (`faults`)."""

    def __init__(self, row, rules, envelope=True):
        self.row = row
        self.run_id = row["run_id"]
        self.page_no = row.get("page_no")
        try:
            document = json.loads(
                row["body"], parse_int=Decimal, parse_float=Decimal, parse_constant=int
            )
        except (TypeError, ValueError):
            document = None
        fields = document if isinstance(document, dict) else {}
        items = fields.get("items") if envelope else document
        self.readable = isinstance(items, list)
        self.items = items if self.readable else []
        self.next_cursor = fields.get("next_cursor") if self.readable else None
        self.final = self.readable and self.next_cursor in (None, "")
        self.entries, self.records = [], []
        self.faults = (
            []
            if self.readable
            else [dict(position=0, field="body", reason="unreadable")]
        )
        for position, item in enumerate(self.items, 1):
            self._check(position, item if isinstance(item, dict) else {}, rules)

    def _check(self, position, item, rules):
        record = dict(run_id=self.run_id, page_no=self.page_no, position=position)
        errors = []
        for name, (convert, is_valid) in rules.items():
            value = record[name] = convert(item.get(name))
            if value is None or not is_valid(value):
                reason = (
                    "missing"
                    if item.get(name) is None
                    else "type" if value is None else "limit"
                )
                errors.append(dict(position=position, field=name, reason=reason))
        self.faults += errors
        self.entries.append(
            record | {error["field"]: None for error in errors} | {"valid": not errors}
        )
        self.records += [] if errors else [record]


def parse_session_responses(data):
    return [
        JsonFile(row, SESSION_RULES)
        for row in deduplicate_deliveries(data["session_responses"])
    ]


def contract_files(data):
    return [
        JsonFile(row, CONTRACT_RULES, envelope=False)
        for row in deduplicate_deliveries(data["contract_files"])
    ]


def pages(data):
    return [
        JsonFile(row, TRAINEE_RULES)
        for row in deduplicate_deliveries(data["trainee_pages"])
    ]


def iter_consumed_pages(data):
    finished_run_ids = set()
    for page in pages(data):
        if page.run_id not in finished_run_ids:
            yield page
        if page.final:
            finished_run_ids.add(page.run_id)


def ids(data, table):
    return {row["id"] for row in data[table]}


def get_session_ids_by_code(data):
    ids_by_code = {row["code"]: row["id"] for row in data["db_sessions"]}
    for file in parse_session_responses(data):
        for record in file.records:
            ids_by_code.setdefault(record["code"], record["id"])
    return ids_by_code


@dataclass
class ApiRun:
    response: JsonFile | None = None
    pages: list = field(default_factory=list)
    outcome: str = ""

    @property
    def sessions(self):
        return self.response.records if self.response else []

    def trainees(self, today=TODAY):
        active_session_ids = {
            record["id"] for record in self.sessions if record["date_fin"] >= today
        }
        records = (record for page in self.pages for record in page.records)
        return [
            (
                record
                if record["session_id"] in active_session_ids
                else record | {"email": None}
            )
            for record in records
        ]


def api_runs(data):
    runs = defaultdict(ApiRun)
    ids_by_code = get_session_ids_by_code(data)
    stored_ids = ids(data, "db_sessions")
    for file in parse_session_responses(data):
        runs[file.run_id].response = file
    for page in iter_consumed_pages(data):
        runs[page.run_id].pages.append(page)
    for run in runs.values():
        if not (run.response and run.response.readable):
            run.outcome = "no_response"
        elif not all(page.readable for page in run.pages):
            run.outcome = "unreadable_page"
        elif not any(page.final for page in run.pages):
            run.outcome = "no_final_page"
        elif any(file.faults for file in [run.response, *run.pages]):
            run.outcome = "invalid_record"
        elif any(
            ids_by_code[record["code"]] != record["id"] for record in run.sessions
        ):
            run.outcome = "code_clash"
        elif (
            {record["session_id"] for record in run.trainees()}
            - {record["id"] for record in run.sessions}
            - stored_ids
        ):
            run.outcome = "unknown_session"
        else:
            run.outcome = "loaded"
    return dict(sorted(runs.items()))


def get_loaded_api_runs(data):
    return {
        run_id: run for run_id, run in api_runs(data).items() if run.outcome == "loaded"
    }


def build_siret(client_id):
    return "FR" + str(client_id).zfill(11)


def load_api(data, now=NOW, check_sirets=True):
    table_names = ("db_clients", "db_sessions", "db_stagiaires")
    clients, sessions, trainees = tables = [
        {row["id"]: dict(row) for row in data[name]} for name in table_names
    ]
    for run in get_loaded_api_runs(data).values():
        existing_sirets = {row["siret"] for row in clients.values()}
        new_sirets = {
            build_siret(record["client_id"])
            for record in run.sessions
            if record["client_id"] not in clients
        }
        if check_sirets and any(
            len(siret) > 14 or siret in existing_sirets for siret in new_sirets
        ):
            continue
        for record in run.sessions:
            client_id = record["client_id"]
            new_client = dict(
                id=client_id, siret=build_siret(client_id), created_at=now
            )
            clients.setdefault(client_id, new_client)["raison_sociale"] = record[
                "client_raison_sociale"
            ]
            sessions.setdefault(record["id"], {"created_at": now}).update(
                pick(record, "id", *SESSION_COLUMNS)
            )
        for record in run.trainees(now.date()):
            trainees.setdefault(record["id"], {"created_at": now}).update(
                pick(record, *TRAINEE_RULES)
            )
    data.update(
        {name: list(table.values()) for name, table in zip(table_names, tables)}
    )


def iter_valid_contract_records(data):
    client_ids = ids(data, "db_clients")
    session_ids = ids(data, "db_sessions")
    for file in contract_files(data):
        if not file.faults and all(
            r["client_id"] in client_ids and r["session_id"] in session_ids
            for r in file.records
        ):
            yield from file.records


def load_contracts(data, now=NOW):
    contracts = {row["id"]: dict(row) for row in data["db_contrats"]}
    for record in iter_valid_contract_records(data):
        contracts.setdefault(record["id"], {"created_at": now}).update(
            pick(record, *CONTRACT_RULES)
        )
    data["db_contrats"] = list(contracts.values())


class CsvExport:
    """A parsed CSV landing file: `raw` records, valid `records` and `rejects`."""

    def __init__(self, row):
        self.row = row
        self.run_id = row["run_id"]
        self.raw = []
        self.records = []
        self.rejects = []
        body = io.StringIO(
            (row["body"] or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *lines = [line for line in csv.reader(body, delimiter=";") if line] or [
            []
        ]
        for record_no, line in enumerate(lines, 2):
            record_key = pick(row, "run_id", "file_name") | {"record_no": record_no}
            raw = {name: dict(zip(header, line)).get(name) for name in CSV_COLUMNS}
            self.raw.append(record_key | raw | {"nb_fields": len(line)})
            rating = integer(raw["note_globale"])
            required = dict(
                session_id=integer(raw["session_id"]),
                date_saisie=day(raw["date_saisie"]),
                note_globale=rating if rating in range(1, 6) else None,
            )
            errors = (
                ["short_row"]
                if len(line) < len(header)
                else [name for name in required if required[name] is None]
            )
            if errors:
                self.rejects.append(record_key | {"errors": ",".join(errors)})
            else:
                optional = {
                    name: (raw[name] or "").strip() or None
                    for name in ("stagiaire_email", "commentaire")
                }
                self.records.append(
                    required
                    | optional
                    | {"source_csv": row["file_name"], "run_id": self.run_id}
                )


def parse_csv_exports(data):
    return [
        CsvExport(row)
        for row in deduplicate_deliveries(data["feedback_files"])
        if row["file_name"].endswith(".csv")
    ]


def satisfies_feedback_constraints(record, session_ids):
    return (
        record["session_id"] in session_ids
        and len(record["stagiaire_email"] or "") <= 255
    )


def get_rejected_csv_run_ids(data):
    session_ids = ids(data, "db_sessions")
    return {
        file.run_id
        for file in parse_csv_exports(data)
        if file.row["body"] is None
        or not all(
            satisfies_feedback_constraints(record, session_ids)
            for record in file.records
        )
    }


def get_valid_csv_records(data):
    rejected_run_ids = get_rejected_csv_run_ids(data)
    return [
        record
        for file in parse_csv_exports(data)
        if file.run_id not in rejected_run_ids
        for record in file.records
    ]


def natural_key(row):
    return row["session_id"], row["stagiaire_email"], row["date_saisie"]


def upsert_feedback(data, records, now=NOW):
    """Upsert the records by natural key and return those that were inserted."""
    table = [dict(row) for row in data["db_feedbacks"]]
    rows_by_key = defaultdict(list)
    inserted = []
    max_id = max(ids(data, "db_feedbacks"), default=0)
    for row in table:
        rows_by_key[natural_key(row)].append(row)
    for record in records:
        matches = (
            rows_by_key[natural_key(record)]
            if record["stagiaire_email"] is not None
            else []
        )
        if not matches:
            inserted.append(record)
            matches.append({"id": max_id + len(inserted), "created_at": now})
            table.append(matches[0])
        for row in matches:
            row.update(omit(record, "run_id"))
    data["db_feedbacks"] = table
    return inserted


def treated(row, today=TODAY):
    age_days = (today - row["date_saisie"]).days
    email = row["stagiaire_email"]
    return row | {
        "commentaire": None if age_days > 30 else row["commentaire"],
        "stagiaire_email": (
            pseudonym(email) if age_days > 180 and "@" in (email or "") else email
        ),
    }


def apply_retention(data, today=TODAY):
    """Apply feedback retention unless it would cause a natural key collision. Return whether it was applied."""
    before = data["db_feedbacks"]
    after = [treated(row, today) for row in before]
    existing_keys = set(map(natural_key, before))
    if any(
        natural_key(new) != natural_key(old) and natural_key(new) in existing_keys
        for old, new in zip(before, after)
    ):
        return False
    data["db_feedbacks"] = after
    return True


def refresh(data, now=NOW):
    load_api(data, now)
    upsert_feedback(data, get_valid_csv_records(data), now)
    load_contracts(data, now)
    return apply_retention(data, now.date())
