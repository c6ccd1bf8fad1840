"""Factories for test rows and files with overridable defaults. All names and email addresses are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

LOADED_AT = datetime(2025, 1, 1, 8)
RECEIVED_AT = datetime(2026, 3, 1, 12)
HEADER = "session_id;stagiaire_email;date_saisie;note_globale;commentaire"


def client(id, **changes):
    return (
        dict(
            id=id, siret=f"ZZ{id}", raison_sociale=f"Client {id}", created_at=LOADED_AT
        )
        | changes
    )


def session(id, **changes):
    dates = dict(
        date_debut=date(2026, 3, 2), date_fin=date(2026, 3, 20), created_at=LOADED_AT
    )
    return (
        dict(
            id=id,
            code=f"ABC-{id}",
            titre="Soudure",
            client_id=1,
            duree_heures=7,
            places_max=10,
        )
        | dates
        | changes
    )


def trainee(id, **changes):
    return (
        dict(
            id=id,
            session_id=1,
            prenom="Ana",
            nom="Roy",
            email=f"t{id}@example.test",
            created_at=LOADED_AT,
        )
        | changes
    )


def feedback(id, **changes):
    key = dict(
        session_id=1,
        stagiaire_email=f"t{id}@example.test",
        date_saisie=date(2026, 3, 10),
    )
    return (
        dict(
            id=id,
            note_globale=4,
            commentaire="Bien",
            source_csv="old.csv",
            created_at=LOADED_AT,
        )
        | key
        | changes
    )


def contract(id, **changes):
    terms = dict(
        statut="actif", montant_ht=Decimal("100.00"), date_signature=date(2026, 1, 5)
    )
    return (
        dict(id=id, client_id=1, session_id=1, created_at=LOADED_AT) | terms | changes
    )


def session_item(id, **changes):
    return session(id, client_raison_sociale="Client 1") | changes


def response(run_id, *items, **changes):
    return (
        dict(run_id=run_id, received_at=RECEIVED_AT, body=to_json({"items": items}))
        | changes
    )


def page(run_id, *items, page_no=1, next_cursor=None, **changes):
    body = to_json({"items": items, "next_cursor": next_cursor})
    return (
        dict(
            run_id=run_id,
            page_no=page_no,
            request_cursor=None,
            received_at=RECEIVED_AT,
            body=body,
        )
        | changes
    )


def export(run_id, *lines, **changes):
    return (
        dict(
            run_id=run_id,
            file_name="a.csv",
            received_at=RECEIVED_AT,
            body="\r\n".join([HEADER, *lines]),
        )
        | changes
    )


def contract_file(run_id, *items, **changes):
    return dict(run_id=run_id, received_at=RECEIVED_AT, body=to_json(items)) | changes


def request(request_id, address, kind="erase"):
    return dict(
        request_id=request_id, address=address, kind=kind, received_at=RECEIVED_AT
    )


def to_json(value) -> str:
    return json.dumps(value, default=str)
