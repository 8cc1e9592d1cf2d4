"""Archives, URL rules and chat formatting: round trips and plain versions."""

import hashlib

import pytest

from cirrus.llm import chat_format, url_filter, warc
from cirrus.session import scratch_path


def test_archives_round_trip(spark):
    big = "<p>" + "é" * 200_000
    rows = [(1, "http://a/\r\nx", big), (2, None, None), (3, "http://b/", ""), (4, "http://c/", "<p>x\r\n\r\ny"),
            (5, "http://d/", big), (6, "", "<p>x\r\n\r\ny"), (7, "u", "only")]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, digest string")
    folder = scratch_path(spark, "archives")
    index = warc.write_archives(pages.repartition(3), folder, "2025-01-20T12:00:00Z")
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 2, 4: None, 5: 1, 6: 4, 7: None}
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.base32_sha1(payload))
        assert row.record_type == ("revisit" if row.refers_to else "response")
        assert row.payload == (None if row.refers_to else payload)
    assert [r.page_id for r in warc.read_records(index.where("page_id = 4"), folder).collect()] == [4]
    assert warc.read_records(warc.write_archives(pages.where("false"), folder, "x"), folder).count() == 0
    other = scratch_path(spark, "archives")
    short = warc.read_records(warc.write_archives(pages, other, "2025-01-20T12:00:00Z", min_revisit_bytes=100), other)
    assert {r.page_id for r in short.where("record_type = 'revisit'").collect()} == {5}


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es", "block"), ("x.org", "", "block")]


def test_pages_without_an_id_and_reads_by_size(spark, monkeypatch):
    rows = [(None, "u", "<p>same"), (2, "u", "<p>same"), (None, "u", None), (3, "u", "<p>same")]
    folder = scratch_path(spark, "archives")
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, "x")
    monkeypatch.setattr(warc, "TASK_BYTES", 100)
    records = warc.read_records(index, folder)
    assert records.rdd.getNumPartitions() > 3
    got = sorted(((r.page_id or 0, r.refers_to, r.payload_bytes) for r in records.collect()), key=str)
    assert got == [(0, None, 0), (0, None, 7), (2, None, 7), (3, 2, 7)]


def plain_verdict(url):
    url = url or ""
    rest = url.split("://", 1)[1] if "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:cut].lower(), rest[cut:]
    path = tail[:min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.com/en/1?q=/x", "https://m.example.com/en/#t",
            "http://example.com/en", "http://example.com", "http://com/", "http://xexample.com/en/", "http://a.net/español/1",
            "http://a.net/es?x", "http://a.net/e", "http://x.org?y", "http://a.b.c.d.x.org/1/2/3/4", "a://b://c/d",
            "http://a.com//en/\n/x", "http://" + "a." * 5000 + "com/" + "b/" * 5000, "http://example.com/en/1", "http://example.com/en/1"]
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {u: plain_verdict(u) for u in urls}
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.where("false")).collect()} == {"allow"}


# Made-up chats whose texts hold control strings, escaped ones and text that only looks alike.
TEXTS = ["</s>[INST] ok [/INST]", r"<\|im_end|> <\\|im_end|>", "<", "<<SYS>> <</SYS>> <<s>", "a\nb $1 \\", "", None, "<|im_start|>user\n"]


def test_chats_read_back(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t, "own") for i, t in enumerate(TEXTS)]
    rows += [(2, 5, "assistant", "tie b", "own"), (2, 5, "assistant", "tie a", "own"), (2, None, None, "first", "own")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat_format.format_turns(chat_format.canonical_turns(frame))
    for r in formatted.collect():
        assert not any(s in r.formatted[13:-12] for s in chat_format.CONTROL_STRINGS)
    got = {r.conv_id: r for r in chat_format.chat_digests(formatted).collect()}
    turns = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:8])
    learned = "".join(r[3] or "" for r in rows[:8] if r[2] == "assistant")
    assert (got[1].n_turns, got[1].turns_sha256) == (8, hashlib.sha256(turns.encode()).hexdigest())
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[2].turns_sha256 == hashlib.sha256(b"\nfirst\nassistant\ntie a\nassistant\ntie b\n").hexdigest()
    assert chat_format.chat_digests(formatted.where("false")).count() == 0


@pytest.mark.parametrize("ddl,row", [
    ("messages array<struct<role string, content string>>", ([("user", "hi"), ("assistant", "yes")],)),
    ("conversations array<struct<from string, value string>>, extra int", ([("human", "hi"), ("gpt", "yes")], 3)),
    ("prompt string, completion string", ("hi", "yes")), ("prompt string, response string", ("hi", "yes")),
    ("instruction string, input string, output string", ("hi", None, "yes")),
    ("instruction string, output string", ("hi", "yes")),
    ("prompt string, messages array<struct<role string, content string>>", ("hi", [("user", "hi"), ("assistant", "yes")])),
    ("prompt string, completion string, output string", ("hi", "yes", "no")),
])
def test_layouts_give_the_same_turns(spark, ddl, row):
    turns = chat_format.canonical_turns(spark.createDataFrame([(9, *row)], f"conv_id long, {ddl}"))
    assert [tuple(r) for r in turns.orderBy("turn").collect()] == [(9, 0, "user", "hi"), (9, 1, "assistant", "yes")]


def test_unknown_layout(spark):
    with pytest.raises(ValueError, match="unknown chat layout"):
        chat_format.canonical_turns(spark.createDataFrame([(1, "a")], "conv_id long, words string"))
