"""Reading by column name, and validation of submitted risk configurations."""

import datetime as dt
import os

import pytest

from arrearskit.operators.risk_config import (InvalidRiskConfig, parse_cutoffs_json, validate_cutoffs,
                                              validate_risk_configs)
from arrearskit.sources.readers import MissingColumnsError, read_applications_csv, scan_applications
from arrearskit.sources.schemas import APPLICATION_COLUMNS

# Bodies submitted as cutoff files (made up for the test), with the expected outcome.
BODIES = [
    ('{"low_min_ext_score": 0.65, "high_max_ext_score": 0.45}', None, 0.65, 0.45),
    ('{"high_max_ext_score": 0.4}', None, 0.65, 0.4),
    ('{"low_min_ext_score": 0.6}', None, 0.6, 0.45),
    ("{}", None, 0.65, 0.45),
    ('{"low_min_ext_score": 1, "high_max_ext_score": 0}', None, 1.0, 0.0),
    ("[0.6, 0.4]", "not_object", None, None),
    ('{"low_min_ext_score": 0.6, "medium_band": 0.1}', "unknown_key", None, None),
    ('{"low_min_ext_score": "0.6"}', "not_number", None, None),
    ('{"high_max_ext_score": true}', "not_number", None, None),
    ('{"low_min_ext_score": NaN}', "not_number", None, None),
    ('{"low_min_ext_score": 0.5, "high_max_ext_score": 0.5}', "bad_order", None, None),
    ('{"low_min_ext_score": 0.4, "high_max_ext_score": 0.6}', "bad_order", None, None),
    ('{"high_max_ext_score": 0.7}', "bad_order", None, None),
    ('{"low_min_ext_score": 0.6,', "not_json", None, None),
    (None, "not_json", None, None),
    ('{"Low_Min_Ext_Score": 0.6}', "unknown_key", None, None),
    ('  \n{ "low_min_ext_score" : 0.66 }\n', None, 0.66, 0.45),
    ('{"low_min_ext_score": 0.6, "low_min_ext_score": 0.72}', None, 0.72, 0.45),
    ('{"low_min_ext_score": {"value": 0.6}}', "not_number", None, None),
    ('{"low_min_ext_score": 6.3e-1, "high_max_ext_score": 4.1E-1}', None, 0.63, 0.41),
    ('{"low_min_ext_score": null}', "not_number", None, None),
    ('{"low_min_ext_score": Infinity, "high_max_ext_score": 0.3}', "not_number", None, None),
    ('"just text"', "not_object", None, None),
    ('{"high_max_ext_score": 0.3, "extra": NaN}', "unknown_key", None, None),
]


def test_config_table_validation(spark):
    rows = [(i, "n", body, dt.datetime(2026, 1, 1)) for i, (body, *_rest) in enumerate(BODIES)]
    df = spark.createDataFrame(rows, "config_id long, name string, body string, submitted_at timestamp")
    got = {r["config_id"]: r for r in validate_risk_configs(df).collect()}
    for i, (_, error, low, high) in enumerate(BODIES):
        r = got[i]
        assert r["error"] == error, (i, BODIES[i])
        assert r["valid"] is (error is None)
        assert (r["low_min_ext_score"], r["high_max_ext_score"]) == (low, high)


def test_driver_side_rules_match_table_rules():
    for body, error, low, high in BODIES:
        if error is None:
            cut = parse_cutoffs_json(body)
            assert (cut.low_min_ext_score, cut.high_max_ext_score) == (low, high)
        else:
            with pytest.raises(InvalidRiskConfig) as exc:
                parse_cutoffs_json(body)
            assert exc.value.reason == error


@pytest.mark.parametrize("bad", [{"low_min_ext_score": True}, {"low_min_ext_score": float("nan")},
                                 {"x": 0.5}, {"high_max_ext_score": 0.9}, [0.6, 0.4]])
def test_mapping_validation_rejects(bad):
    with pytest.raises(InvalidRiskConfig):
        validate_cutoffs(bad)


def test_csv_read_by_name_with_extra_and_reordered_columns(spark, scratch):
    header = ["EXTRA"] + list(reversed(APPLICATION_COLUMNS)) + ["loaded_at"]
    values = {"SK_ID_CURR": "7", "TARGET": "1.0", "AMT_CREDIT": "1000", "AMT_ANNUITY": "", "AMT_INCOME_TOTAL": "10",
              "DAYS_BIRTH": "-100", "DAYS_EMPLOYED": "365243", "CODE_GENDER": "F", "NAME_CONTRACT_TYPE": "Cash loans",
              "AMT_GOODS_PRICE": "900", "CNT_FAM_MEMBERS": "2", "REGION_RATING_CLIENT": "3",
              "EXT_SOURCE_1": "0.5", "EXT_SOURCE_2": "NaN", "EXT_SOURCE_3": "0.25", "EXTRA": "x",
              "loaded_at": "2026-01-01"}
    path = os.path.join(scratch, "apps.csv")
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n" + ",".join(values[h] for h in header) + "\n")
    r = read_applications_csv(spark, path).first()
    assert list(r.asDict()) == APPLICATION_COLUMNS
    assert r["SK_ID_CURR"] == 7 and r["TARGET"] == 1 and r["AMT_ANNUITY"] is None
    assert r["EXT_SOURCE_2"] is None and r["REGION_RATING_CLIENT"] == 3


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([(1, 0)], "SK_ID_CURR long, target int")
    with pytest.raises(MissingColumnsError) as exc:
        scan_applications(df)
    message = str(exc.value)
    assert "TARGET" in message and "EXT_SOURCE_3" in message and "AMT_CREDIT" in message
