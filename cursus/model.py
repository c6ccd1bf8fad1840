"""Schemas, keys and constraints for the five stored tables and the four landing feeds.

Names are French because the source systems use them: a *stagiaire* is a trainee, a *contrat* a
contract, *raison_sociale* a company name, *date_saisie* the date feedback was entered,
*note_globale* its rating and *montant_ht* an amount before tax.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

AMOUNT_TYPE = "decimal(12,2)"
AMOUNT_TOTAL_TYPE = "decimal(22,2)"

# Contract statuses: active and settled.
STATUS_ACTIVE = "actif"
STATUS_SETTLED = "solde"

MIN_RATING = 1
LOW_RATING_THRESHOLD = 2
MAX_RATING = 5


@dataclass(frozen=True)
class Field:
    """A column definition. If `parent` is set, the column is a foreign key to that table's `id`."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. In a landing feed, rows with the same `key` are deliveries of the same file."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def label(self) -> str:
        """The name without its storage prefix, as used in reports and in a relational database."""
        return self.name.removeprefix("db_")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def max_length(self, column: str) -> int:
        return next(field.max_length for field in self.fields if field.name == column)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, in schema order, and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.fields)
        )


_ID = Field("id", "bigint")
_CREATED_AT = Field("created_at", "timestamp_ntz", nullable=True)

CLIENTS = Table(
    "db_clients",
    (
        _ID,
        Field("siret", "string", max_length=14),
        Field("raison_sociale", "string", max_length=255),
        _CREATED_AT,
    ),
    unique=(("siret",),),
)

SESSIONS = Table(
    "db_sessions",
    (
        _ID,
        Field("code", "string", max_length=64),
        Field("titre", "string", max_length=255),
        Field("client_id", "bigint", parent=CLIENTS),
        Field("date_debut", "date"),
        Field("date_fin", "date"),
        Field("duree_heures", "int"),
        Field("places_max", "int"),
        _CREATED_AT,
    ),
    unique=(("code",),),
)

TRAINEES = Table(
    "db_stagiaires",
    (
        _ID,
        Field("session_id", "bigint", parent=SESSIONS),
        Field("prenom", "string", max_length=128),
        Field("nom", "string", max_length=128),
        Field("email", "string", nullable=True, max_length=255),
        _CREATED_AT,
    ),
)

# Feedback is unique per session, author and day. Anonymous rows have a null email and never conflict.
FEEDBACK_KEY = ("session_id", "stagiaire_email", "date_saisie")

FEEDBACKS = Table(
    "db_feedbacks",
    (
        _ID,
        Field("session_id", "bigint", parent=SESSIONS),
        Field("stagiaire_email", "string", nullable=True, max_length=255),
        Field("date_saisie", "date"),
        Field("note_globale", "int"),
        Field("commentaire", "string", nullable=True),
        Field("source_csv", "string", max_length=255),
        _CREATED_AT,
    ),
    unique=(FEEDBACK_KEY,),
)

CONTRACTS = Table(
    "db_contrats",
    (
        _ID,
        Field("client_id", "bigint", parent=CLIENTS),
        Field("session_id", "bigint", parent=SESSIONS),
        Field("statut", "string", max_length=16),
        Field("montant_ht", AMOUNT_TYPE),
        Field("date_signature", "date"),
        _CREATED_AT,
    ),
)

# In dependency order: parent tables come before their children.
STORED_TABLES = (CLIENTS, SESSIONS, TRAINEES, FEEDBACKS, CONTRACTS)

_RUN_ID = Field("run_id", "bigint")
_DELIVERY_FIELDS = (
    Field("received_at", "timestamp_ntz"),
    Field("body", "string", nullable=True),
)

SESSION_RESPONSES = Table(
    "session_responses", (_RUN_ID, *_DELIVERY_FIELDS), key=("run_id",)
)

TRAINEE_PAGES = Table(
    "trainee_pages",
    (
        _RUN_ID,
        Field("page_no", "int"),
        Field("request_cursor", "string", nullable=True),
        *_DELIVERY_FIELDS,
    ),
    key=("run_id", "page_no"),
)

FEEDBACK_FILES = Table(
    "feedback_files",
    (_RUN_ID, Field("file_name", "string"), *_DELIVERY_FIELDS),
    key=("run_id", "file_name"),
)

CONTRACT_FILES = Table("contract_files", (_RUN_ID, *_DELIVERY_FIELDS), key=("run_id",))

FEEDS = (SESSION_RESPONSES, TRAINEE_PAGES, FEEDBACK_FILES, CONTRACT_FILES)

# Data subject requests. `kind` is expected to be `erase` or `export`.
PRIVACY_REQUESTS = Table(
    "privacy_requests",
    (
        Field("request_id", "bigint"),
        Field("address", "string", nullable=True),
        Field("kind", "string"),
        Field("received_at", "timestamp_ntz"),
    ),
    key=("request_id",),
)
