"""Patient journey study definition: the three milestones and the user-configurable settings."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, fields

# Claim statuses. A reversed claim was approved by the plan but never picked up by the patient.
REJECTED, REVERSED, PAID = "RJ", "RV", "PD"

# Reject codes related to drug distribution rather than patient coverage.
DISTRIBUTION_REJECT_CODES = ("R6", "4W")

PATIENT = "patient_id"
# Canonical name of the product column within the library, regardless of its source column in `products`.
PRODUCT = "product_group"
JOURNEY_KEY = (PATIENT, PRODUCT)


@dataclass(frozen=True)
class Milestone:
    """The earliest claim per patient and product with a status in `statuses`."""

    tag: str
    statuses: tuple[str, ...]

    def column(self, field: str) -> str:
        """Return the journey column name for `field` of this milestone's claim."""
        return f"first_{self.tag}_{field}"

    @property
    def class_flag(self) -> str:
        """Name of the column that flags the claim as the patient's first in the drug class."""
        return f"new_to_class_{self.tag}_flag"

    @property
    def qualifier(self) -> str:
        """Name of the boolean column that marks a claim as eligible for this milestone."""
        return f"may_be_{self.tag}"


ATTEMPT = Milestone("rx", (REJECTED, REVERSED, PAID))
APPROVAL = Milestone("appr", (REVERSED, PAID))
FILL = Milestone("fill", (PAID,))
MILESTONES = (ATTEMPT, APPROVAL, FILL)
_MILESTONE_CLASSES = tuple(f"{milestone.tag}_class" for milestone in MILESTONES)


@dataclass(frozen=True)
class Study:
    """Configuration for a study.

    Attributes:
        basket: The products under study, as values of `group_col`.
        group_col: The column of `products` that groups drug codes into products.
        class_basket: The products used to determine "new to class". Defaults to the basket.
        rx_class, appr_class, fill_class: Per-milestone overrides of `class_basket`. If a class is empty, no
            patient is flagged as new.
        final_only: Tags of the milestones for which only the final claim of a pharmacy visit is eligible.
        exclude_reject_codes: Claims whose first reject code is listed here are ineligible for the attempt milestone.
        keep_null_reject: Whether claims with a null reject code pass the `exclude_reject_codes` filter.
        keep_repeats: Let duplicate claims and dimension rows fan out in the output, so that the quality
            checks expose them. By default they are deduplicated.
        loose_matching: Ignore case and trailing spaces in statuses, flags, drug codes, product names, grades
            and reject codes, as many databases do. Product names are then normalized to the basket's spelling.
            By default strings must match exactly.
    """

    basket: Collection[str]
    group_col: str = PRODUCT
    class_basket: Collection[str] | None = None
    final_only: Collection[str] = ()
    exclude_reject_codes: Collection[str] = ()
    keep_null_reject: bool = True
    keep_repeats: bool = False
    rx_class: Collection[str] | None = None
    appr_class: Collection[str] | None = None
    fill_class: Collection[str] | None = None
    loose_matching: bool = False

    def __post_init__(self) -> None:
        for setting in (
            "basket",
            "class_basket",
            "final_only",
            "exclude_reject_codes",
            *_MILESTONE_CLASSES,
        ):
            values = getattr(self, setting)
            if values is None:
                continue
            if isinstance(values, str) or None in values:
                raise ValueError(f"{setting} must be a list of names, got {values!r}")
            object.__setattr__(self, setting, tuple(sorted(set(values))))
        if not self.basket:
            raise ValueError("the basket is empty")
        if self.class_basket == ():
            raise ValueError("the class basket is empty")
        unknown_tags = set(self.final_only) - {
            milestone.tag for milestone in MILESTONES
        }
        if unknown_tags:
            raise ValueError(
                f"final_only names unknown milestones: {sorted(unknown_tags)}"
            )
        if self.loose_matching:
            self._unify_spellings()

    def _unify_spellings(self) -> None:
        """Normalize product names that differ only in case or trailing spaces, preferring the basket's spelling."""
        canonical_names = {}
        for setting in ("basket", "class_basket", *_MILESTONE_CLASSES):
            if (names := getattr(self, setting)) is not None:
                normalized = {
                    canonical_names.setdefault(name.lower().rstrip(" "), name)
                    for name in names
                }
                object.__setattr__(self, setting, tuple(sorted(normalized)))

    def to_json(self, **extra: object) -> str:
        """Serialize the settings and any `extra` job settings to JSON. Equal studies produce identical output."""
        omitted = [name for name in _MILESTONE_CLASSES if getattr(self, name) is None]
        omitted += [] if self.loose_matching else ["loose_matching"]
        settings = {
            name: value for name, value in asdict(self).items() if name not in omitted
        }
        return json.dumps(settings | extra, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> Study:
        """Deserialize a study from the output of `to_json`."""
        field_names = {setting.name for setting in fields(cls)}
        return cls(
            **{
                name: value
                for name, value in json.loads(text).items()
                if name in field_names
            }
        )

    @property
    def drug_class(self) -> tuple[str, ...]:
        """The products used to compute new-to-class flags, unless a milestone overrides them."""
        return tuple(self.class_basket or self.basket)

    def class_of(self, milestone: Milestone) -> tuple[str, ...]:
        """Return the products used to compute the milestone's new-to-class flag."""
        override = getattr(self, f"{milestone.tag}_class")
        return self.drug_class if override is None else override

    @property
    def basket_and_class(self) -> tuple[str, ...]:
        """All products whose claims the study needs: the basket plus each milestone's drug class."""
        return tuple(sorted(set(self.basket).union(*map(self.class_of, MILESTONES))))


# Used by the built-in queries when no study is specified.
DEFAULT_STUDY = Study(
    basket=("QUORVEX", "QUORVEX XR", "TELBRANO", "MIRZUDAL", "OSKAVUNE")
)
