"""Test loading synthetic claims into the data mart when the patient dimension is too large to broadcast."""

from claimloom.exports.mart import ClaimsMart
from claimloom.operators.lookup import BROADCAST_LIMIT_SETTING
from claimloom.session import changed_settings
from tests.support import RecordingStore, collect_sorted_rows, get_shuffle_keys


def test_facts_are_shuffled_once_with_large_patient_dimension(spark, store):
    codes_df = spark.range(4000).selectExpr(
        "if(id < 2000, 'hot', string(id)) AS patient_id",
        "string(id) AS claim_number",
        "DATE '2017-01-01' AS claim_date",
        "if(id % 2 = 0, 'D1', NULL) AS npi",
        "'CONDOR' AS source",
        "'diag' AS code_type",
        "'U1' AS code",
    )
    mart = ClaimsMart(store)
    recording_store = mart._facts = RecordingStore(mart._facts)
    with changed_settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        mart.load(1, codes_df.union(codes_df))
    expected = {"hot": 2000, "D1": 2000, "U1": 4000} | {
        str(patient): 1 for patient in range(2000, 4000)
    }
    assert dict(collect_sorted_rows(mart.usage(), "member", "fact_rows")) == expected
    salted_keys = [
        key
        for key in get_shuffle_keys(recording_store.written["load=1"])
        if "_salt" in key
    ]
    assert salted_keys == [{"patient_id", "_salt"}] * 2
