"""Risk-tier cutoffs: defaults, validation of a mapping, and of submitted files.

A configuration holds ``low_min_ext_score`` (a score at or above it is Low
risk) and ``high_max_ext_score`` (a score below it is High risk).  A key left
out keeps its default, and high must be strictly below low.

``validate_risk_configs`` checks a whole table of submitted JSON bodies;
``validate_cutoffs`` checks one mapping on the driver before a job starts.
Both apply the same rules, so a configuration accepted by one is accepted by
the other.
"""

from __future__ import annotations

import json
import math
import sys
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

LOW_KEY = "low_min_ext_score"
HIGH_KEY = "high_max_ext_score"
# Default cutoffs: Low risk at or above 0.65, High risk below 0.45.
DEFAULT_LOW = 0.65
DEFAULT_HIGH = 0.45
ERROR_ORDER = ("not_json", "not_object", "unknown_key", "not_number", "bad_order")


class InvalidRiskConfig(ValueError):
    """A cutoff configuration that cannot be used; ``reason`` is its error code."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


@dataclass(frozen=True)
class RiskCutoffs:
    low_min_ext_score: float = DEFAULT_LOW
    high_max_ext_score: float = DEFAULT_HIGH


def validate_cutoffs(thresholds: dict | RiskCutoffs | None = None) -> RiskCutoffs:
    """Validate a mapping of cutoffs; booleans, NaN and infinities are rejected."""
    if thresholds is None:
        return RiskCutoffs()
    if isinstance(thresholds, RiskCutoffs):
        thresholds = {LOW_KEY: thresholds.low_min_ext_score,
                      HIGH_KEY: thresholds.high_max_ext_score}
    if not isinstance(thresholds, dict):
        raise InvalidRiskConfig("not_object", "cutoffs must be a mapping")
    unknown = sorted(set(thresholds) - {LOW_KEY, HIGH_KEY})
    if unknown:
        raise InvalidRiskConfig("unknown_key", ", ".join(map(str, unknown)))
    values = {LOW_KEY: DEFAULT_LOW, HIGH_KEY: DEFAULT_HIGH}
    for key, value in thresholds.items():
        try:
            number = math.nan if isinstance(value, bool) or not isinstance(value, (int, float)) else float(value)
        except OverflowError:  # an integer beyond every double
            number = math.inf
        if not math.isfinite(number):
            raise InvalidRiskConfig("not_number", key)
        values[key] = number
    if not values[HIGH_KEY] < values[LOW_KEY]:
        raise InvalidRiskConfig("bad_order", f"{HIGH_KEY} must be below {LOW_KEY}")
    return RiskCutoffs(values[LOW_KEY], values[HIGH_KEY])


def parse_cutoffs_json(text: str | None) -> RiskCutoffs:
    """Parse and validate one JSON body; a repeated key keeps its last value."""
    if text is None:
        raise InvalidRiskConfig("not_json", "empty body")
    try:
        parsed = json.loads(text)
    except ValueError as exc:
        raise InvalidRiskConfig("not_json", str(exc)) from None
    if not isinstance(parsed, dict):
        raise InvalidRiskConfig("not_object", type(parsed).__name__)
    return validate_cutoffs(parsed)


def read_cutoffs_json(spark: SparkSession, path: str) -> RiskCutoffs:
    """Load and validate the cutoffs of one JSON file, wherever Spark can read it."""
    rows = spark.read.text(path, wholetext=True).limit(2).collect()
    return parse_cutoffs_json(rows[0][0] if rows else None)


def _check_bodies(bodies: pd.Series) -> pd.DataFrame:
    """Validate a batch of JSON bodies with the same parser as the driver path."""
    valid, low, high, error = [], [], [], []
    for text in bodies:
        try:
            cut = parse_cutoffs_json(None if text is None or text is pd.NA else str(text))
        except InvalidRiskConfig as exc:
            valid.append(False)
            low.append(None)
            high.append(None)
            error.append(exc.reason)
        else:
            valid.append(True)
            low.append(cut.low_min_ext_score)
            high.append(cut.high_max_ext_score)
            error.append(None)
    return pd.DataFrame({"valid": valid, "low_min_ext_score": low,
                         "high_max_ext_score": high, "error": error})


_CHECK_SCHEMA = StructType([
    StructField("valid", BooleanType()),
    StructField("low_min_ext_score", DoubleType()),
    StructField("high_max_ext_score", DoubleType()),
    StructField("error", StringType()),
])
# Ship this module's validation code to the Python workers with the function
# itself, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_check_bodies_udf = F.pandas_udf(_check_bodies, _CHECK_SCHEMA)


def validate_risk_configs(configs: DataFrame) -> DataFrame:
    """One row per config: valid, the effective cutoffs, or the first error.

    The body must be a JSON object (white space around it allowed); only the
    two cutoff keys may appear (case sensitive, a repeated key takes its last
    value); each value must be a finite number (integers count; strings,
    booleans, null, arrays, objects, NaN and infinities do not); high must be
    below low.  Errors are reported in the order not_json, not_object,
    unknown_key, not_number, bad_order.  The configuration table is small and
    does not grow with the portfolio, so each body is checked by an
    Arrow-batched pandas function using Python's strict JSON parser.
    """
    checked = configs.select("config_id", _check_bodies_udf(F.col("body")).alias("r"))
    return checked.select("config_id", "r.valid", "r.low_min_ext_score",
                          "r.high_max_ext_score", "r.error")


def cutoffs_for_config(configs: DataFrame, config_id: int) -> RiskCutoffs:
    """Look up and validate one submitted configuration; fail if invalid or absent.

    Only the single matching row reaches the driver.
    """
    rows = configs.where(F.col("config_id") == F.lit(config_id)).select("body").limit(2).collect()
    if not rows:
        raise InvalidRiskConfig("unknown_config", f"no risk configuration with id {config_id}")
    return parse_cutoffs_json(rows[0]["body"])
