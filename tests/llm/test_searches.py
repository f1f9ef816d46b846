"""Urls, archives, secrets, personal data and neighbours against plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from sensorlens.llm import archive, neighbours, privacy, secrets, url_rules


def test_url_rules(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("a.b/x", "block"), (None, "block")]
    urls = ["http://x.net/", "https://EXAMPLE.net/en/1?q", "http://m.example.net/fr/1", "http://example.com/de/", "http://myexample.com/de/", "http://x.net?a/b",
            "http://example.com/de", None, "no scheme", "http://a.b/xy/z", "http://c.a.b/x", "ftp://a.b/?/x", "http://x.net/#top", "http://x.net/"]
    want = ["net/", "example.net/en/", "net/", "example.com/de/", None, None, None, None, None, "a.b/x", "a.b/x", None, "net/", "net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rule_table = spark.createDataFrame(rules, "rule string, verdict string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, rule_table).collect()}
    assert [got[n].rule for n in range(len(urls))] == want
    assert (got[1].host, got[1].path, got[1].verdict, got[5].host, got[5].path) == ("example.net", "/en/1", "allow", "x.net", "")
    assert url_rules.judge_urls(pages.limit(0), rule_table).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rule_table.limit(0)).collect()} == {"allow"}


def test_archive_gives_records_back(spark, tmp_path):
    long = "ü" * 60
    rows = [(5, "http://a/", long), (3, "http://b/", long), (9, None, long), (1, "u", "small"), (2, "u", "small"), (4, "u", None), (None, "u", long)]
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    got = {r.page_id: r for r in archive.read_index(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), None: ("revisit", 3), 1: ("response", None), 2: ("response", None), 4: ("response", None)}
    records = {r.page_id: r for r in archive.read_records(spark, str(tmp_path / "a")).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert bytes(records[page_id].payload) == payload and got[page_id].payload_bytes == len(payload) and got[page_id].intact
        assert got[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
        head, body = bytes(records[page_id].record).split(b"\r\n\r\n", 1)
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and body == (payload if length else b"") + b"\r\n\r\n"
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 3


def test_secrets(spark):
    # All credentials below are made up for this test.
    novel = "q7Xz0Lw9Vb3Ks8Tn2Rp5"
    text = f'é password = "hunter2hunter2" token:short AKIAABCDEFGHIJKL {"0a" * 16} the bearer {novel} or secret configuration_identifier'
    got = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.find_secrets(text)]
    assert got == [("assign", 'password = "hunter2hunter2'), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0a" * 16), ("novel", novel)]
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (None, "", None)], "doc_id long, text string, findings string")
    rows = {r.doc_id: r for r in secrets.secret_report(docs.drop("findings")).collect()}
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex, rows[1].n_novel) == (1, 1, 1, 1)
    base = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in secrets.find_secrets(text)[:3])
    assert rows[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and rows[1].spans.startswith(base)
    assert rows[2].spans == "" and rows[None].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_long_random_keys_are_secrets():
    # Random strings made up for this test.
    rng = random.Random(5)
    for alphabet in ("0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"):
        for size in (20, 40, 72, 128, 300, 512, 2000, 9000):
            key = "".join(rng.choices(alphabet, k=size))
            assert secrets.find_secrets(f"the bearer {key} is new") == [(11, 3, 11 + size)], (alphabet, size)
    for plain in ("-" * 200, "AB" * 90, "the/path/to/some/other/folder/with/settings/and/more/settings/of/the/service/that/reads/them",
                  "a_rather_long_name_of_a_function_that_reads_the_settings_of_every_service_and_checks_them_in_order"):
        assert secrets.find_secrets(f"the bearer {plain} is new") == []


def test_keys_after_any_sensitive_word():
    # The key is made up for this test.
    key = "q7Xz0Lw9Vb3Ks8Tn2Rp5"
    for text in ("authorization" + " is" * 19 + f" token, then comes the {key}", f"private_key:\n  {key}\n", f"secret token {key}"):
        assert [text[a:b] for a, _, b in secrets.find_secrets(text)] == [key]
    assert secrets.find_secrets("token" + " is" * 30 + f" {key}") == []


def _luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if n % 2 else int(d) for n, d in enumerate(reversed(digits))) % 10 == 0


def _personal(text):
    """The base findings by plain regular expressions."""
    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and _luhn(digits(v))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, right) in enumerate(kinds) for m in re.finditer(p, text or "") if right(m[0]))


def test_personal_data(spark):
    rng = random.Random(8)
    # Made-up addresses and numbers, and random strings of the characters they consist of.
    parts = ["a@b.cd", "é.x@y-z.co.uk_q@r.st", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "+12", "x@", "@y.z", "🙂", "\n"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(200)]
    texts += ["".join(rng.choice("a1.@+- 4_") for _ in range(rng.randint(0, 60))) for _ in range(600)]
    texts += [None, "a" * 50_000, "a@" + "b." * 20_000 + "c", "1 " * 20_000, "1." * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in docs.select("doc_id", privacy.base_findings(F.coalesce("text", F.lit(""))).alias("spans")).collect()}
    for n, text in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in got[n]] == _personal(text), text


def test_telling_terms_are_removed(spark):
    # Invented people and addresses: the name stands beside one address only, "write" beside all.
    rows = [(n, f"Note {n}: write to Quintella at q@made.up about part {n * 7}.\nMore text {n}.") for n in range(6)]
    rows += [(n, f"Please write to p{n}@made.up for offer {n}, says the team.") for n in range(6, 60)]
    rows += [(60, "Quintella was seen; her address is q@made.up now."), (61, "Quintella in another text"), (61, None), (None, "call +1 (555) 010-9999")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitised(docs).collect()}
    assert clean[60] == "[REMOVED] was seen; her address is [EMAIL] now."
    assert clean[7] == "Please write to [EMAIL] for offer 7, says the team." and clean[None] == "call [PHONE]"
    assert privacy.personal_data_report(docs).count() == len(rows)


def test_telling_terms_are_removed_everywhere(spark):
    # Invented people and addresses: the name stands far from the address, or without it.
    rows = [(n, f"Quintella wrote part {n}. {'Then came many other words. ' * 9}Write to q@made.up for more.") for n in range(12)]
    rows += [(n, f"Then came many other words. Quiet part {n} wrote: write for more to p{n}@made.up") for n in range(12, 400)]
    rows += [(400, "We met Quintella again."), (None, "We saw Quintella again.")]
    clean = {r.doc_id: r.text for r in privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[400] == "We met [REMOVED] again." and clean[None] == "We saw [REMOVED] again."
    assert clean[3].startswith("[REMOVED] wrote part 3. Then came") and clean[20].endswith("wrote: write for more to [EMAIL]")


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)]
    v[100:700] = v[100]  # copies of one vector
    rows = [(n, [float(x) for x in row]) for n, row in enumerate(v)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (None, rows[0][1]), (5080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        assert [r for r, _, _ in sorted(found)] == list(range(1, 21))
        score = np.round((v * v[q]).sum(1), 9)
        best = [n for n in np.lexsort((np.arange(3000), -score)) if n != q][:20]
        hits += len({n for _, n, _ in found} & set(best))
    assert hits >= 0.9 * 20 * len(got)
    assert neighbours.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_small_groups_have_all_neighbours(spark):
    rng = np.random.default_rng(4)
    v = np.repeat(rng.normal(size=(60, 16)), 10, axis=0) + 1e-3 * rng.normal(size=(600, 16))
    table = spark.createDataFrame([(n, [float(x) for x in row]) for n, row in enumerate(v)], "vec_id long, embedding array<double>")
    for settings in (neighbours.IndexSettings(list_size=10), neighbours.IndexSettings(list_size=10, probes=1)):
        found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, settings=settings).groupBy("query_id").count().collect()
        assert [r["count"] for r in found] == [20] * 30


def test_repeated_rows_cost_no_neighbours(spark):
    rng = np.random.default_rng(6)
    rows = [(n, v.tolist()) for n, v in enumerate(rng.normal(size=(200, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    once, thrice = (sorted(tuple(r) for r in neighbours.nearest_vectors(df, F.col("vec_id") % 20 == 0).collect())
                    for df in (table, table.union(table).union(table)))
    assert len(once) == 200 and [r[:3] for r in once] == [r[:3] for r in thrice]
