"""Test payload decoding and JDBC catalog reads."""

from __future__ import annotations

import datetime
import uuid

from tagrhythm.sources import payloads
from tagrhythm.sources.inputs import create_jobs_df, read_table
from tests.fleet import frame, collect_sorted_tuples

VALID_ELEMENT = '{"TagId":1,"Time":5,"Value":1.5}'

# All response payloads, including the malformed ones, are synthetic test data.
STATUS_CASES = {
    None: "missing",
    " \t\r\n": "missing",
    "[]": "empty",
    " [\n] ": "empty",
    f"[{VALID_ELEMENT}]": "ok",
    '[{"Extra":{"a":[1]},"Time":5,\n"TagId":9223372036854775807}]': "ok",
    VALID_ELEMENT: "malformed",
    "null": "malformed",
    "<html>Bad gateway</html>": "malformed",
    f"[{VALID_ELEMENT}": "malformed",
    f"[{VALID_ELEMENT},]": "malformed",
    f"[{VALID_ELEMENT}] trailing": "malformed",
    f"[{VALID_ELEMENT}],[{VALID_ELEMENT}]": "malformed",
    f"[{VALID_ELEMENT}]]": "malformed",
    f"[{VALID_ELEMENT},null]": "malformed",
    f"[{VALID_ELEMENT},7]": "malformed",
    f"[[{VALID_ELEMENT}]]": "malformed",
    '[{"TagId":1}]': "malformed",
    '[{"tagid":1,"time":5}]': "malformed",
    '[{"TagId":"1","Time":5}]': "malformed",
    '[{"TagId":1,"Time":5.5}]': "malformed",
    '[{"TagId":9223372036854775808,"Time":5}]': "malformed",
    '[{"TagId":1,"Time":5,"Value":NaN}]': "malformed",
    "[{'TagId':1,'Time':5}]": "malformed",
}
VALUE_CASES = {
    "1.5": 1.5,
    "-2": -2.0,
    "1e3": 1_000.0,
    '"7.5"': 7.5,
    '" 7.5 "': 7.5,
    "null": None,
    '""': None,
    '"NaN"': None,
    '"Infinity"': None,
    '"1.5d"': None,
    "1e999": None,
    "true": None,
    "[1]": None,
}


def parse(spark, texts):
    rows = [(payload_id, 1, 0, 10, 20, text) for payload_id, text in enumerate(texts)]
    schema = "payload_id bigint, tag_id bigint, from_s bigint, to_s bigint, fetched_s bigint, payload string"
    return payloads.parse_payloads(frame(spark, rows, schema))


def test_single_error_invalidates_entire_payload(spark):
    parsed_df = parse(spark, STATUS_CASES)
    assert dict(collect_sorted_tuples(parsed_df, "payload", "status")) == STATUS_CASES
    assert payloads.decode_readings(parsed_df).count() == list(
        STATUS_CASES.values()
    ).count("ok")


def test_quarantine_preserves_raw_text_of_unreadable_payloads(spark):
    quarantined_df = payloads.get_unreadable_payloads(
        payloads.drop_redundant_payload_text(parse(spark, STATUS_CASES))
    )
    expected = {
        text: status
        for text, status in STATUS_CASES.items()
        if status in ("missing", "malformed")
    }
    assert dict(collect_sorted_tuples(quarantined_df, "payload", "status")) == expected


def test_invalid_value_becomes_null_without_dropping_row(spark):
    elements = [
        *(f'{{"TagId":1,"Time":5,"Value":{text}}}' for text in VALUE_CASES),
        '{"TagId":1,"Time":5}',
    ]
    decoded_df = payloads.decode_readings(parse(spark, [f"[{','.join(elements)}]"]))
    assert collect_sorted_tuples(decoded_df, "element_no", "value") == list(
        enumerate([*VALUE_CASES.values(), None])
    )


def test_counts_elements_outside_requested_tag_or_time_range(spark):
    text = '[{"TagId":1,"Time":0,"Value":1},{"TagId":1,"Time":10},{"TagId":1,"Time":-1},{"TagId":2,"Time":5}]'
    assert collect_sorted_tuples(payloads.count_elements(parse(spark, [text]))) == [
        (0, "ok", 4, 1, 3)
    ]


def test_job_entries_are_numbered_in_input_order(spark):
    start = datetime.date(2024, 1, 1)
    trigger = datetime.date(2024, 2, 1)
    jobs_df = create_jobs_df(spark, [(9, start, trigger), (3, start, trigger)])
    assert collect_sorted_tuples(jobs_df) == [
        (1, 9, start, trigger),
        (2, 3, start, trigger),
    ]
