"""Record layout of the vehicle-emission stream and the prediction form.

Everything that names a field, a feature position, a category or an input
domain lives here, so that the operators stay generic over a `FeatureSpec`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeatureSpec:
    """Schema, feature order, label and request domains of one record layout."""

    numeric: tuple[str, ...]
    flags: tuple[str, ...]
    label: str
    categories: tuple[str, ...]
    category_input: str
    numeric_defaults: tuple[float, ...]
    numeric_bounds: tuple[tuple[float, float], ...]
    integral: frozenset[str] = field(default_factory=frozenset)

    @property
    def features(self) -> tuple[str, ...]:
        """The model inputs in vector order: numbers first, then flags."""
        return self.numeric + self.flags

    @property
    def fields(self) -> tuple[str, ...]:
        """Every record field in wire order (features with the label before the flags)."""
        return self.numeric + (self.label,) + self.flags

    @property
    def measures(self) -> tuple[str, ...]:
        """The numeric record fields, label included."""
        return self.numeric + (self.label,)

    @property
    def n_features(self) -> int:
        return len(self.numeric) + len(self.flags)

    @property
    def request_inputs(self) -> tuple[str, ...]:
        """The inputs of a prediction request, in validation order."""
        return self.numeric + (self.category_input,)

    @property
    def default_category(self) -> str:
        return self.categories[0]

    def record_schema(self) -> T.StructType:
        """The fixed, all-nullable record schema used to decode and parse records."""
        return T.StructType(
            [T.StructField(n, T.DoubleType(), True) for n in self.measures]
            + [T.StructField(n, T.BooleanType(), True) for n in self.flags]
        )


# The vehicle record: five measured inputs, the CO2 label and five fuel-type
# flags; fuel codes D, E, N, X, Z in flag order. Form defaults and inclusive
# input ranges are those of the prediction form.
VEHICLE = FeatureSpec(
    numeric=(
        "Engine_Size",
        "Cylinders",
        "Fuel_Consumption_City",
        "Fuel_Consumption_Hwy",
        "Fuel_Consumption_Comb",
    ),
    flags=("Fuel_Type_D", "Fuel_Type_E", "Fuel_Type_N", "Fuel_Type_X", "Fuel_Type_Z"),
    label="CO2_Emissions",
    categories=("D", "E", "N", "X", "Z"),
    category_input="fuel_type",
    numeric_defaults=(1.5, 4.0, 8.0, 6.0, 7.0),
    numeric_bounds=((0.0, 10.0), (1.0, 16.0), (0.0, 30.0), (0.0, 30.0), (0.0, 30.0)),
    integral=frozenset({"Cylinders"}),
)

# Default settings of the incremental regressor: initial step, inverse-scaling
# power and L2 penalty.
DEFAULT_ETA0 = 0.01
DEFAULT_POWER_T = 0.25
DEFAULT_ALPHA = 0.0001

# The fixed linear model used for scoring checks, in feature order, and its intercept.
FIXED_WEIGHTS = (5.0, 6.0, 2.0, 3.0, 15.0, 25.0, -90.0, -70.0, -5.0, -4.0)
FIXED_INTERCEPT = 20.0

# Unit suffix of a formatted prediction.
PREDICTION_UNIT = " g/km CO₂"
