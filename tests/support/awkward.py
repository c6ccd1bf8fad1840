"""Small random tables with duplicate keys, orphaned foreign keys and boundary values.

All names, addresses, phone numbers and corrupted files here are synthetic test data.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

from tests.support import rows
from tests.support.by_hand import NOW, TODAY, pseudonym

PLAINTEXT_EMAILS = [
    "a@x.test",
    "A@x.test",
    " a@x.test\xa0",
    "zoé@x.test",
    "ZOÉ@x.test",
    "b@x.test",
    "c@x.test",
]
EMAILS = [
    *PLAINTEXT_EMAILS,
    None,
    None,
    "",
    " ",
    "no-at-sign",
    pseudonym("a@x.test"),
    pseudonym("zoé@x.test"),
]
FIRST_NAMES = [
    "Zoé",
    "ZOÉ ",
    "Zoe\N{COMBINING ACUTE ACCENT}",
    "Jean-Luc",
    "Ana",
    "",
    "\t",
    "Léo",
    "Max",
]
CLIENT_NAMES = [
    "Alpha",
    "alpha ",
    "Alpha",
    "Alphas",
    "Älpha",
    "lpha",
    "Alpah",
    "",
    " ",
    "a",
    "b",
    "🙂a",
    "🙃a",
]
COMMENTS = [
    None,
    None,
    "",
    "NULL",
    "Très bien",
    "merci ZOÉ !",
    "mon Manager",
    "le management",
    "vu avec luc",
    'dit "dense"; puis\nrien',
    "c:\\cours\\",
    "👍 formation pénible",
]
STATUSES = ["actif", "actif", "solde", "Actif", "actif ", ""]
REQUEST_KINDS = ["erase", "export", "Erase"]
AGES_IN_DAYS = [-2, 0, 3, 4, 30, 31, 175, 180, 181, 183, 185, 400]
MALFORMED_JSON = [
    None,
    "",
    "<html>",
    '{"items": [{"id": 1}',
    '{"items": null}',
    '{"items": []} {}',
    "[[]",
    "null",
]
EDGE_CASE_VALUES = [
    None,
    "",
    "4.",
    "1e1",
    4.5,
    True,
    [],
    {"a": 1},
    "2025-02-30",
    "2025-1-5",
    "x" * 300,
    -1,
    2**63,
    2**31,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    landing_tables = {
        "session_responses": [
            generator.response(run_id) for run_id in range(1, 90) if run_id % 29
        ],
        "trainee_pages": [
            page for run_id in range(2, 92) for page in generator.pages(run_id)
        ],
        "feedback_files": [
            generator.export(run_id, name)
            for run_id in range(1, 30)
            for name in generator.file_names()
        ],
        "contract_files": [generator.contract_file(run_id) for run_id in range(1, 50)],
    }
    for files in landing_tables.values():
        files.extend(generator.sample(files, 8))
        generator.shuffle(files)
    return landing_tables | {
        "db_clients": [generator.client(id) for id in range(1, 20)],
        "db_sessions": [generator.session(id) for id in range(1, 40)],
        "db_stagiaires": [generator.trainee(id) for id in range(-5, 150)],
        "db_feedbacks": [generator.feedback(2**33 + 3 * id) for id in range(500)],
        "db_contrats": [generator.contract(id) for id in range(1, 20)],
        "privacy_requests": [
            rows.request(id, *case)
            for id, case in enumerate(product(EMAILS, REQUEST_KINDS))
        ],
    }


class _RowGenerator(random.Random):
    def sometimes(self, probability: float) -> bool:
        return self.random() < probability

    def day(self) -> date:
        return TODAY - timedelta(self.choice(AGES_IN_DAYS))

    def load_time(self) -> datetime | None:
        return self.choice(
            [
                None,
                NOW - timedelta(7),
                NOW - timedelta(7, 0, -1),
                NOW + timedelta(1),
                rows.LOADED_AT,
            ]
        )

    def arrival(self, run_id: int) -> datetime:
        return datetime(2026, 2, 25) + timedelta(
            days=run_id // 2 % 17, hours=self.randrange(60)
        )

    def session_id(self, max_id: int = 42) -> int:
        return self.choice([1, 1, 2, self.randint(1, max_id)])

    def client(self, id):
        return rows.client(
            id,
            siret=f"FR{id + 1:011d}",
            raison_sociale=self.choice(CLIENT_NAMES),
            created_at=self.load_time(),
        )

    def session(self, id):
        end_date = self.choice(
            [
                self.day(),
                self.day(),
                TODAY - timedelta(1),
                date(2021, 3, 15),
                date(2021, 3, 16),
            ]
        )
        return rows.session(
            id,
            code=f"{self.choice(['AB-', 'AB-', 'ab-', 'É-X-', '--', 'SOLO'])}{id}",
            titre=self.choice(["Tôle", "tôle", "Tôle ", ""]),
            client_id=self.choice([1, self.randint(1, 22)]),
            date_debut=end_date - timedelta(self.choice([-1, 0, 1, 27, 200])),
            date_fin=end_date,
            duree_heures=self.choice([0, 7, 2**31 - 1]),
            places_max=self.choice([-1, 0, 1, 8, 2**31 - 1]),
            created_at=self.load_time(),
        )

    def trainee(self, id):
        names = dict(
            prenom=self.choice(FIRST_NAMES),
            nom=self.choice(["Roy", "roy ", "Ly", "Gil", ""]),
        )
        session_id = self.choice([self.session_id(), self.randint(1, 42)])
        return rows.trainee(
            id,
            session_id=session_id,
            email=self.choice(EMAILS),
            created_at=self.load_time(),
            **names,
        )

    def feedback(self, id):
        return rows.feedback(
            id,
            session_id=self.session_id(),
            stagiaire_email=self.choice(
                [None, self.choice(EMAILS), self.choice(EMAILS)]
            ),
            date_saisie=self.day(),
            note_globale=self.choice([0, 1, 1, 1, 1, 2, 3, 4, 5, 99]),
            commentaire=self.choice([None, self.choice(COMMENTS)]),
            source_csv=self.choice(["a.csv", "a.csv", "A.csv"]),
            created_at=self.load_time(),
        )

    def contract(self, id):
        return rows.contract(
            id,
            client_id=self.randint(1, 21),
            session_id=self.randint(1, 42),
            statut=self.choice(STATUSES),
            montant_ht=Decimal(
                self.choice(["0", "-5.50", "100", "100", "9999999999.99"])
            ),
            date_signature=self.choice(
                [self.day(), date(2021, 3, 15), date(2021, 3, 16), date(2025, 12, 31)]
            ),
            created_at=self.load_time(),
        )

    def spoil(self, item: dict):
        """Vary the id format, and occasionally corrupt a field, drop a field or return a non-object value."""
        id = item["id"]
        item["id"] = self.choice(
            [id, id, float(id), f" {id}\t", f"{id}.00", f"{id:+04d}"]
        )
        if self.sometimes(0.04):
            item[self.choice(sorted(item))] = self.choice(EDGE_CASE_VALUES)
        if self.sometimes(0.01):
            del item[self.choice(sorted(item))]
        return self.choice([None, "text", [1]]) if self.sometimes(0.008) else item

    def land(self, file: dict) -> dict:
        body_override = (
            {"body": self.choice(MALFORMED_JSON)} if self.sometimes(0.05) else {}
        )
        return file | {"received_at": self.arrival(file["run_id"])} | body_override

    def response(self, run_id):
        def make_item():
            id = self.choice([1, self.randint(35, 46)])
            code = f"NEW-{self.randint(35, 46) if self.sometimes(0.05) else id}-{self.randrange(2)}"
            client_fields = dict(
                client_id=self.choice([1, 2, 20, 21, -7, 10**12]),
                client_raison_sociale=self.choice(CLIENT_NAMES[:3]),
            )
            start_date = self.choice(
                ["0001-01-01", "2026-03-01T00:00:00", "2026-03-01"]
            )
            return rows.session_item(
                id,
                code="AB-2" if self.sometimes(0.01) else code,
                date_debut=start_date,
                date_fin=self.day(),
                **client_fields,
            )

        return self.land(
            rows.response(
                run_id, *(self.spoil(make_item()) for _ in range(self.randrange(5)))
            )
        )

    def pages(self, run_id):
        def make_item():
            extra_fields = {
                self.choice(["telephone_personnel", "Email", "a.b"]): self.choice(
                    [None, "0639980000", {"rue": 1}]
                ),
            }
            session_id = self.choice([1, 1, self.randint(33, 41)])
            return self.spoil(
                rows.trainee(
                    self.randint(140, 160),
                    session_id=session_id,
                    email=self.choice([*PLAINTEXT_EMAILS, ""]),
                    **extra_fields,
                )
            )

        page_count = self.randint(1, 4)
        for page_no in range(1, page_count + 1):
            if self.sometimes(0.05):
                continue
            next_cursor = (
                self.choice([None, ""]) if page_no == page_count else f"c{page_no + 1}"
            )
            request_cursor = None if page_no == 1 else f"c{page_no}"
            yield self.land(
                rows.page(
                    run_id,
                    *(make_item() for _ in range(self.randrange(3))),
                    page_no=page_no,
                    next_cursor=(
                        self.choice([None, "c2", "lost", 0])
                        if self.sometimes(0.15)
                        else next_cursor
                    ),
                    request_cursor=(
                        self.choice([None, "", "c2", "0"])
                        if self.sometimes(0.15)
                        else request_cursor
                    ),
                )
            )

    def file_names(self):
        return self.sample(
            ["a.csv", "B.csv", "é.csv", "a.CSV", "notes.txt"], self.randint(1, 3)
        )

    def export(self, run_id, file_name):
        header = [
            name for name in [*rows.HEADER.split(";"), "canal"] if self.sometimes(0.95)
        ]
        self.shuffle(header)
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer,
            delimiter=";",
            lineterminator=self.choice(["\r\n", "\n"]),
            quoting=quoting,
        )
        writer.writerow(header)
        for _ in range(self.randrange(12)):
            record = self.feedback(0) | {
                "canal": "web",
                "session_id": self.session_id(41),
            }
            if self.sometimes(0.1):
                record[self.choice(sorted(record))] = self.choice(
                    [*EDGE_CASE_VALUES, " +01.0 "]
                )
            fields = [record[name] for name in header]
            writer.writerow(
                self.choice([fields[:-1], [*fields, "more"], [], [""]])
                if self.sometimes(0.1)
                else fields
            )
        body = self.choice(["", "", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
        body = self.choice([None, ""]) if self.sometimes(0.08) else body
        return rows.export(
            run_id, file_name=file_name, received_at=self.arrival(run_id), body=body
        )

    def contract_file(self, run_id):
        amounts = [12, 0.005, -0.005, "2.675", "-12.345", "+7", 1e-7, 9999999999.994]
        items = (
            self.contract(self.randint(12, 28))
            | {
                "montant_ht": self.choice(
                    [1e30, 9999999999.995, " 1", "1."]
                    if self.sometimes(0.03)
                    else amounts
                )
            }
            for _ in range(self.randrange(4))
        )
        return self.land(rows.contract_file(run_id, *map(self.spoil, items)))
