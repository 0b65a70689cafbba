"""The ten output tables of a build, each defined as a projection of the milestone claims."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from claimtrail.operators.journey import to_journey_table
from claimtrail.operators.milestones import to_detail_table
from claimtrail.operators.repeats import repeat_rows
from claimtrail.operators.winners import (
    has_key_row,
    journey_multiplicity,
    reached,
    milestone_multiplicity,
    milestone_sequence_key,
)
from claimtrail.sources.inputs import Inputs
from claimtrail.study import (
    APPROVAL,
    ATTEMPT,
    FILL,
    JOURNEY_KEY,
    PATIENT,
    PRODUCT,
    Milestone,
    Study,
)


@dataclass(frozen=True)
class Step(ABC):
    """A build step that produces one table.

    Attributes:
        label: The step's name in the tracker.
        table: The table's name in the warehouse.
        milestone: The milestone that determines which patients and products have a row.
        follows: The label of the step whose row count this one should equal on clean data.
    """

    label: str
    table: str
    milestone: Milestone
    follows: str | None = None

    @abstractmethod
    def rows(
        self, milestone_claims: DataFrame, inputs: Inputs, study: Study
    ) -> DataFrame:
        """Build the table from the milestone claims and their source inputs."""

    def order(self, study: Study) -> list[str]:
        """Return the key columns that identify and sort the table's rows."""
        return [PATIENT, study.group_col]

    def clustering(self, study: Study) -> list[str]:
        """Return the clustering columns, or none if duplicates are kept, as one patient could then overload a bucket."""
        return [] if study.keep_repeats else self.order(study)

    def rows_per_winner(self) -> Column:
        """Return the output row count per patient and product when duplicates are kept, or null for no rows."""
        return when(has_key_row(self.milestone), 1)


class KeyStep(Step):
    """Builds a milestone's sequence key table."""

    def rows(
        self, milestone_claims: DataFrame, inputs: Inputs, study: Study
    ) -> DataFrame:
        sequence_keys = milestone_claims.filter(has_key_row(self.milestone)).select(
            PATIENT, PRODUCT, milestone_sequence_key(self.milestone)
        )
        return sequence_keys.toDF(*self.order(study))

    def order(self, study: Study) -> list[str]:
        return [PATIENT, study.group_col, self.milestone.column("seq")]


class DetailStep(Step):
    """Builds a milestone's claim detail table."""

    def rows(
        self, milestone_claims: DataFrame, inputs: Inputs, study: Study
    ) -> DataFrame:
        first_claims = milestone_claims.filter(reached(self.milestone)).select(
            *JOURNEY_KEY, self.milestone.tag
        )
        if study.keep_repeats:
            first_claims = repeat_rows(
                first_claims, milestone_multiplicity(self.milestone)
            )
        return to_detail_table(
            first_claims.select(*JOURNEY_KEY, f"{self.milestone.tag}.*"),
            self.milestone,
            study,
        )

    def rows_per_winner(self) -> Column:
        return when(reached(self.milestone), milestone_multiplicity(self.milestone))


class ClassStep(Step):
    """Builds a milestone's new-to-class flag table."""

    def rows(
        self, milestone_claims: DataFrame, inputs: Inputs, study: Study
    ) -> DataFrame:
        return milestone_claims.filter(has_key_row(self.milestone)).select(
            *self.order(study), self.milestone.class_flag
        )

    def order(self, study: Study) -> list[str]:
        return [PATIENT, self.milestone.column("seq")]


class JourneyStep(Step):
    """Builds the patient journey table."""

    def rows(
        self, milestone_claims: DataFrame, inputs: Inputs, study: Study
    ) -> DataFrame:
        return to_journey_table(milestone_claims, inputs.service_period, study)

    def rows_per_winner(self) -> Column:
        return when(reached(self.milestone), journey_multiplicity())


INTERMEDIATE_STEPS = (
    KeyStep("1A", "first_attempt", ATTEMPT),
    DetailStep("1B", "first_attempt_detail", ATTEMPT, follows="1A"),
    KeyStep("2A", "first_approval", APPROVAL),
    DetailStep("2B", "first_approval_detail", APPROVAL, follows="2A"),
    KeyStep("3A", "first_fill", FILL),
    DetailStep("3B", "first_fill_detail", FILL, follows="3A"),
    ClassStep("4A", "new_to_class_attempt", ATTEMPT, follows="1A"),
    ClassStep("4B", "new_to_class_approval", APPROVAL, follows="2A"),
    ClassStep("4C", "new_to_class_fill", FILL, follows="3A"),
)
JOURNEY_STEP = JourneyStep("5", "patient_journey", ATTEMPT, follows="1B")
STEPS = (*INTERMEDIATE_STEPS, JOURNEY_STEP)
