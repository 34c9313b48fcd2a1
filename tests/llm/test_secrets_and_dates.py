"""Secrets found by the vote of labelers, and the dates of archive records."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime, timezone

from flowlens.llm import personal_data, web_archive


def test_named_secrets_are_found_and_checksums_are_not(spark, monkeypatch):
    # Tokens, passwords and checksums are made up for the test.
    code = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    secrets = {0: f'log in with token = "{code(0)}" now', 1: f"é password: {code(1)[:24]}", 2: f"API_KEY={code(2).upper()}", 3: f"the secret is {code(3)}"}
    others = [f"commit {code(4)} mends it", f"sha256 {code(5)}", f"see {code(6)}", "token = none", "key: short1", "keys open/close-2024-01-01/every-door", None, "",
              "a@b.org 10.0.0.1 1.2.3.999", "x1" * 50_000]
    docs = spark.createDataFrame([*secrets.items(), *enumerate(others, len(secrets))], "doc_id long, text string")
    find = lambda: {r.doc_id: [s.value for s in r.spans if s.rule != 1] for r in personal_data.find_personal_data(docs).collect()}
    found = find()
    assert [found[i] for i in secrets] == [[code(0)], [code(1)[:24]], [code(2).upper()], [code(3)]]
    assert all(not found[i] for i in range(len(secrets), len(docs.collect())))

    unsure = ([0.0] * (len(personal_data.LABELERS) + len(personal_data.KINDS) - 1), 0.0)
    monkeypatch.setattr(personal_data, "train_classifier", lambda spans: unsure)
    assert not any(find().values())


def test_every_record_has_a_date(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>x", None), (2, None, None, "2020-01-02T03:04:05Z")], "page_id long, url string, html string, date string")
    dates = lambda *at: {(r.page_id, re.search(r"\r\nWARC-Date: (\S+)\r\n", r.header)[1]) for r in web_archive.derive_records(pages, *at).collect()}
    assert dates(datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)) == {(1, "2024-05-06T07:08:09Z"), (2, "2020-01-02T03:04:05Z")}
    assert len(dates()) == 2
