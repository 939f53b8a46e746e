"""Column roles, defaults and fixed parameters of the example and report layouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LABEL = "clicked"
INT_FEATURES = ("int_feature_1",)
CATEGORICAL_FEATURES = ("categorical_feature_2", "categorical_feature_3")

# Defaults for missing values: integers become -1, categoricals the empty string.
INT_DEFAULT = -1
CATEGORICAL_DEFAULT = ""
# Id given to a categorical value that is not in the vocabulary.
OUT_OF_VOCABULARY = -1

DEFAULT_THRESHOLD = 100
DEFAULT_BOUNDARIES = 4
DEFAULT_SLOTS = 10_000
DEFAULT_CROSS_BUCKETS = 1_000_000
DEFAULT_L2 = 60.0

SPLITS = ("train", "eval", "test")

# Report columns.  Integer counts and text columns, as they appear in report headers.
REPORT_INT_COLUMNS = ("impressions", "clicks", "campaign_clicks", "conversions", "revenue")
REPORT_TEXT_COLUMNS = ("zone_id", "banner_id", "geo", "browser", "proxy", "os")
# A report file must name these four columns to yield training examples.
REPORT_REQUIRED = ("conversions", "impressions", "zone_id", "geo")

# Factor kinds used by experiment configs.
# Integer factor names, float factor names (none) and categorical factor names.
INTEGER_FACTORS = ("conversions", "impressions", "clicks", "campaign_clicks", "revenue")
FLOAT_FACTORS: tuple[str, ...] = ()
CATEGORICAL_FACTORS = ("zone_id", "banner_id", "geo", "browser", "proxy")
# Factors that every config starts with, in this order.
DEFAULT_FACTORS = ("impressions", "clicks", "conversions", "revenue")


def id_column(name: str) -> str:
    """Name of the encoded id column of a categorical feature."""
    return f"{name}_id"


@dataclass(frozen=True)
class ExampleSpec:
    """Roles of the columns of a labelled example table."""

    label: str = LABEL
    integers: tuple[str, ...] = INT_FEATURES
    categoricals: tuple[str, ...] = CATEGORICAL_FEATURES

    def raw_schema(self, labelled: bool = True) -> T.StructType:
        fields = [T.StructField(self.label, T.LongType(), False)] if labelled else []
        fields += [T.StructField(c, T.LongType(), False) for c in self.integers]
        fields += [T.StructField(c, T.StringType(), False) for c in self.categoricals]
        return T.StructType(fields)

    def encoded_schema(self, labelled: bool = True) -> T.StructType:
        fields = [T.StructField(self.label, T.LongType(), False)] if labelled else []
        fields += [T.StructField(c, T.LongType(), False) for c in self.integers]
        fields += [T.StructField(id_column(c), T.LongType(), False) for c in self.categoricals]
        return T.StructType(fields)


EXAMPLES = ExampleSpec()

REPORT_SCHEMA = T.StructType(
    [T.StructField("report_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in REPORT_TEXT_COLUMNS]
    + [T.StructField(c, T.LongType()) for c in REPORT_INT_COLUMNS]
)
