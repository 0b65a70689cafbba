"""Property-based tests comparing the journey with a brute-force reference on generated claims and studies."""

from datetime import date

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from claimtrail import Inputs, Study, patient_journey
from tests.support import assert_same_rows, claim, collect_sorted_rows, write_tables

PRODUCT_GROUPS_BY_NDC = {"N1": ["A"], "N2": ["A", "B"], "N3": ["C"], "N4": ["D"]}
STATUSES_BY_MILESTONE = {
    "rx": ("RJ", "RV", "PD"),
    "appr": ("RV", "PD"),
    "fill": ("PD",),
}

baskets = st.sets(st.sampled_from("ABCD"), min_size=1)
studies = st.builds(
    Study,
    basket=baskets,
    class_basket=st.none() | baskets,
    final_only=st.sets(st.sampled_from(list(STATUSES_BY_MILESTONE))),
    exclude_reject_codes=st.sets(st.sampled_from(["R6", "70"])),
    keep_null_reject=st.booleans(),
)


def random_claims(rng) -> list[dict]:
    return [
        claim(
            claim_id,
            rng.choice([None, *range(40)]),
            rng.choice([None, *[date(2023, 1, day) for day in (1, 2, 3)] * 4]),
            rng.choice(["RJ", "RV", "PD"] * 3 + ["XX"]),
            rng.choice([*PRODUCT_GROUPS_BY_NDC, "NX"]),
            rng.choice([*"YYYNNU", None]),
            reject_cd=rng.choice([None, "R6", "70", "75"]),
        )
        for claim_id in rng.sample(range(1200), 500)
    ]


def expected_journeys(claims: list[dict], study: Study) -> list[tuple]:
    """Return the expected rows: patient, product, and each milestone's first claim id and new-to-class flag."""

    def sort_key(row: dict) -> tuple:
        final_flag_rank = {"Y": 0, "N": 1}.get(row["encounter_final_claim_yn"], 2)
        return (
            row["svc_dt"],
            STATUSES_BY_MILESTONE["rx"].index(row["claim_typ"]),
            final_flag_rank,
            str(row["prim_claim_id"]),
        )

    def is_eligible(row: dict, milestone: str) -> bool:
        final_flag = row["encounter_final_claim_yn"]
        reject_code = row["reject_cd"]
        if (
            row["svc_dt"] is None
            or final_flag is None
            or (milestone in study.final_only and final_flag != "Y")
        ):
            return False
        is_excluded = (
            not study.keep_null_reject
            if reject_code is None
            else reject_code in study.exclude_reject_codes
        )
        return row["claim_typ"] in STATUSES_BY_MILESTONE[milestone] and not (
            milestone == "rx" and study.exclude_reject_codes and is_excluded
        )

    def find_first_claim(patient: int, products, milestone: str) -> dict | None:
        eligible_claims = [
            row
            for row in claims
            if row["patient_id"] == patient and is_eligible(row, milestone)
        ]
        return min(
            (
                row
                for row in eligible_claims
                if set(PRODUCT_GROUPS_BY_NDC.get(row["ndc_cd"], ())) & set(products)
            ),
            key=sort_key,
            default=None,
        )

    def get_milestone_values(patient: int, product: str, milestone: str) -> tuple:
        first_claim = find_first_claim(patient, [product], milestone)
        if first_claim is None:
            return None, None
        return str(first_claim["prim_claim_id"]), (
            "Y"
            if first_claim is find_first_claim(patient, study.drug_class, milestone)
            else "N"
        )

    return [
        (
            patient,
            product,
            *[
                value
                for milestone in STATUSES_BY_MILESTONE
                for value in get_milestone_values(patient, product, milestone)
            ],
        )
        for patient in range(40)
        for product in study.basket
        if find_first_claim(patient, [product], "rx")
    ]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(
    rng=st.randoms(use_true_random=True), study=studies, partitions=st.integers(1, 5)
)
def test_journey_matches_reference_regardless_of_duplicates_and_partitioning(
    spark, tmp_path_factory, rng, study, partitions
):
    claims = random_claims(rng)
    products = [
        {"ndc": ndc, "product_group": group}
        for ndc, groups in PRODUCT_GROUPS_BY_NDC.items()
        for group in groups
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("drawn"),
        rx_claims=claims + claims[::7],
        products=products * 2,
    )
    inputs = Inputs(
        spark,
        data_dir,
        rx_claims=Inputs(spark, data_dir).claims.repartition(partitions),
    )
    columns = [
        column
        for milestone in STATUSES_BY_MILESTONE
        for column in (
            f"split_part(first_{milestone}_seq, '-', -1)",
            f"new_to_class_{milestone}_flag",
        )
    ]
    journey = patient_journey(inputs, study).selectExpr(
        "patient_id", "product_group", *columns
    )
    assert_same_rows(collect_sorted_rows(journey), expected_journeys(claims, study))
