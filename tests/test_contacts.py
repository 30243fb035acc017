"""Contact jobs against reference SQL, and bucket bridging on built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from kassa.plans import contacts
from kassa.plans.sql import load

JOBS = [
    ("request_response", contacts.request_response_job),
    ("unhandled_requests", contacts.unhandled_requests_job),
    ("clients_without_contact", contacts.clients_without_contact_job),
    ("contact_frequency", contacts.contact_frequency_job),
    ("request_intervals", contacts.request_intervals_job),
    ("manager_response_times", contacts.manager_response_times_job),
]


def test_answers_cross_hours_and_ties(spark):
    t = dt.datetime
    rows = [
        (1, 7, "request", t(2021, 3, 1, 9, 59, 0), None),
        (2, 7, "call", t(2021, 3, 1, 9, 59, 0), 5),  # same instant counts
        (3, 7, "request", t(2021, 3, 1, 10, 30, 0), None),
        (4, 7, "call", t(2021, 3, 3, 8, 0, 0), 6),  # two days later, other bucket
        (5, 7, "call", t(2021, 3, 3, 8, 0, 0), 5),  # equal time, larger id loses
        (6, 8, "request", t(2021, 3, 1, 10, 0, 0), None),
        (6, 8, "request", t(2021, 3, 1, 10, 0, 0), None),  # exact copy
    ]
    raw = spark.createDataFrame(rows, "contact_id long, client_id long, kind string, ts timestamp_ntz, manager_id long")
    got = {r.request_id: r for r in contacts.request_response(raw).collect()}
    assert (got[1].call_id, got[1].delay_seconds) == (2, 0)
    assert (got[3].call_id, got[3].delay_seconds) == (4, 2 * 86400 - 9000)
    assert got[6].call_id is None and got[6].delay_seconds is None
    gaps = {r.request_id: r for r in contacts.request_intervals(raw).collect()}
    assert gaps[3].previous_request_id == 1 and gaps[3].gap_seconds == 1860
    assert gaps[1].previous_request_id is None
