"""Small synthetic tables in which nearly every row is an edge case.

Values are sampled from short lists, so that ties, nulls, duplicates and boundary date gaps are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from claimtrail.functions.claims import CLAIM_KEY
from claimtrail.sources import schemas
from tests.support import write_tables

SENTINEL_PATIENT_ID = 1

_START_DATE = date(2021, 12, 20)
# These offsets often produce gaps of exactly 30, 60, 90 and 365 days, or one day more or less.
_DAY_OFFSETS = [
    base + step
    for base in (0, 365, 730, 1096)
    for step in (0, 1, 7, 29, 30, 31, 60, 61, 89, 90, 91, 120)
]
_AMOUNTS = [
    None,
    *map(Decimal, ("0", "0.01", "5", "12.50", "80", "-3.25", "9999999999999999.99")),
]
_REJECT_CODES = [None, None, "", "69", "76", "56", "N8", "n8", "70", "75", "R6", "4W"]
_PRODUCTS = [
    ("Q1", "QUORVEX", "QUORVEX", "T"),
    ("Q1", "QUORVEX", "QUORVEX", "T"),
    ("Q2", "QUORVEX", "DULKAPRENE", "G"),
    ("Q2", None, None, "B"),
    ("X1", "QUORVEX XR", "QUORVEX", "t"),
    ("T1", "TELBRANO", "TELBRANO", None),
    ("TM", "TELBRANO", "TELBRANO PEN", "T"),
    ("TM", "MIRZUDAL", "TELBRANO", "T"),
    ("OV", "OSKAVUNE", None, "G"),
    ("OV", "VUNTORIX", None, "G"),
    ("P1", "PELDRUZA", "PELDRUZA", "B"),
    ("L1", "quorvex", "QUORVEX ", "T "),
    ("", "QUORVEX ", None, ""),
]
_BASKETS = {
    "core": ["QUORVEX", "QUORVEX", "TELBRANO", "MIRZUDAL", None],
    "Core": ["QUORVEX XR", "OSKAVUNE", "VUNTORIX"],
    "": ["PELDRUZA", "QUORVEX"],
    "a/b=c é" * 60: ["TELBRANO"],
    "007": ["quorvex"],
    "unknown": ["NO SUCH PRODUCT"],
}
# Synthetic malformed and boundary values to inject into the text extract.
_EDGE_CASE_FIELDS = (
    [
        "",
        " 1",
        "1 ",
        "+1",
        "-",
        "-0",
        "007",
        "1.",
        ".5",
        "1.5",
        "1.55",
        "1.555",
        "1.5555",
        "1e3",
        "1\n",
        "١",
    ]
    + [
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 40 + "1",
    ]
    + ["9999999999999999.99", "10000000000000000", "999999999999999.999", '"7"', "NULL"]
    + [
        "2024-02-29",
        "2023-02-29",
        "0001-01-01",
        "0000-01-01",
        "1582-10-10",
        "2023-1-01",
        "2023-01-01T00",
        "20230101",
    ]
)


def _random_claim(rng: random.Random) -> dict:
    pick = rng.choice
    day = _START_DATE + timedelta(days=pick(_DAY_OFFSETS))
    row = {
        "prim_claim_id": pick(
            [None, -5, 0, 9, 10, 100, 2**63 - 1, *rng.sample(range(1, 2000), 25)]
        ),
        "patient_id": pick(
            [None, -7, *[SENTINEL_PATIENT_ID] * 10, *rng.sample(range(2, 150), 20)]
        ),
        "ndc_cd": pick(
            [None, "NX", "Q1", "Q1", "Q1", *(product[0] for product in _PRODUCTS)]
        ),
        "svc_dt": day if rng.random() < 0.95 else None,
        "claim_typ": pick([None, "pd", "PD ", *["RJ"] * 10, *["RV"] * 5, *["PD"] * 12]),
        "encounter_final_claim_yn": pick([None, "", "y", *"YYYYYYNNNN"]),
        "pharmacy_id": pick([None, 1, 1, 2, 3, 4, 99]),
        "provider_id": pick([None, 5, *rng.sample(range(6, 900), 20)]),
        "data_grade": pick([None, "", "G1", "G1", "G1", "G2", "G3", "G9"]),
        "prim_plan_key": pick([None, *range(1, 8)]),
        "days_supply_cnt": pick([None, -30, 0, 1, 29, 30, 30, 31, 90, 999, 2**31 - 1]),
        "dspnsd_qty": pick([None, Decimal("0.125"), Decimal("30")]),
        "sec_plan_key": pick([None, None, 51, 52]),
        "supplier_id": pick([None, 700, 700, 701]) if rng.random() < 0.995 else 702,
        "loaded_ts": datetime(day.year, day.month, day.day, 23, 59)
        + timedelta(days=pick([-1, 0, 30, 31, 400])),
        "payer_msg": pick([None, None, "", 'line one\nline "two" 確認']),
    }
    for column in schemas.CLAIMS.names:
        if column not in row:
            options = (
                _REJECT_CODES
                if column.endswith("_cd")
                else [None, 0, 3, 10] if "index" in column else _AMOUNTS
            )
            row[column] = pick(options)
    return row


def _with_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    duplicated = [row for row in rows for _ in range(rng.choice([1] * 10 + [2, 3]))]
    return rng.sample(duplicated, len(duplicated))


def _random_updates(claims: list[dict], rng: random.Random) -> list[dict]:
    updates = []
    for update_id in range(len(claims) // 4):
        row = _random_claim(rng)
        if rng.random() < 0.7:
            row["prim_claim_id"] = rng.choice(claims[: len(claims) // 5])[
                "prim_claim_id"
            ]
        change_code = rng.choice([None, "u", "X", *"UUUUUUDDD"])
        if change_code == "D":
            row = {column: row[column] for column in ("prim_claim_id", "loaded_ts")}
        updates.append({"update_id": update_id, "change_cd": change_code, **row})
    return updates


def _random_extract_lines(claims: list[dict], rng: random.Random) -> list[str | None]:
    lines = [
        "|".join(schemas.CLAIMS.names),
        "prim_claim_id|",
        "prim_claim_id",
        None,
        "",
        "|" * 26,
        "|" * 27,
    ]
    for row in claims[:600]:
        fields = [
            "" if row[column] is None else str(row[column])
            for column in schemas.CLAIMS.names
        ]
        for position in rng.sample(
            [3, 3, 3, *range(len(fields))], rng.choice([0, 1, 1, 1, 2])
        ):
            fields[position] = rng.choice(_EDGE_CASE_FIELDS)
        lines.append("|".join(fields[: rng.choice([26, *[27] * 20])]))
    return lines


def _random_activity(rng: random.Random) -> dict:
    start = _START_DATE + timedelta(
        days=rng.choice(_DAY_OFFSETS) - rng.choice([0, 364, 365, 366])
    )
    end = start + timedelta(days=rng.choice([-1, 0, 29, 89, 90, 364, 455, 900]))
    return {
        "patient_id": rng.choice([SENTINEL_PATIENT_ID, *rng.sample(range(2, 170), 5)]),
        "active_from": rng.choice([None, *[start] * 9]),
        "active_to": rng.choice([None, date(9999, 12, 31), *[end] * 12]),
    }


def _random_tracker_row(rng: random.Random) -> dict:
    return {
        "step": rng.choice(["1A", "1a", "1B", "5", "10"]),
        "table_name": rng.choice(["a", "B"]),
        "completed_time": datetime(2030, 1, rng.randint(1, 4)),
        "row_count": rng.choice([0, 5, 7, 10**12]),
    }


def write_edge_case_tables(
    output_dir: Path, seed: int = 7, num_claims: int = 1500
) -> str:
    """Write tables for about `num_claims` claims. As in a real fact table, rows sharing a claim key are identical."""
    rng = random.Random(seed)
    candidates = (_random_claim(rng) for _ in range(num_claims))
    claims = list(
        {tuple(row[column] for column in CLAIM_KEY): row for row in candidates}.values()
    )
    grades = [
        ("G1", "FULL", "PLAN", "COMPLETE", "Y"),
        ("G2", "full", None, "NONE", "N"),
        ("G3", *[None] * 4),
    ]
    pharmacies = [(1, "R"), (2, "M"), (2, "M"), (3, None), (4, "r"), (5, "S"), (5, "S")]
    return write_tables(
        output_dir,
        rx_claims=_with_duplicates(claims, rng),
        claim_updates=_with_duplicates(_random_updates(claims, rng), rng),
        claim_extract=[
            {
                "line_id": line_id,
                "file_nm": f"file_{line_id // 400}.txt",
                "line_txt": text,
            }
            for line_id, text in enumerate(_random_extract_lines(claims, rng))
        ],
        patient_activity=_with_duplicates(
            [_random_activity(rng) for _ in range(num_claims // 5)], rng
        ),
        products=[
            dict(zip(("ndc", "product_group", "mkted_prod_nm", "mkted_prod_typ_cd"), p))
            for p in _PRODUCTS
        ],
        pharmacies=[
            dict(zip(schemas.PHARMACIES.names, pharmacy)) for pharmacy in pharmacies
        ],
        data_grades=[dict(zip(schemas.DATA_GRADES.names, grade)) for grade in grades],
        market_baskets=[
            {"basket_nm": name, "product_group": p}
            for name, ps in _BASKETS.items()
            for p in ps
        ],
        qc_tracker=[_random_tracker_row(rng) for _ in range(80)],
    )
