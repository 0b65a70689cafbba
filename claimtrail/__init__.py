"""New-to-brand patient journeys from pharmacy claims, on Spark."""

from claimtrail.operators.journey import patient_journey
from claimtrail.operators.outline import journey_outline
from claimtrail.plans.build import JourneyBuild, clean_up
from claimtrail.sources.inputs import Inputs
from claimtrail.sources.warehouse import Warehouse
from claimtrail.study import APPROVAL, ATTEMPT, FILL, Study

__all__ = [
    "APPROVAL",
    "ATTEMPT",
    "FILL",
    "Inputs",
    "JourneyBuild",
    "Study",
    "Warehouse",
    "clean_up",
    "journey_outline",
    "patient_journey",
]
