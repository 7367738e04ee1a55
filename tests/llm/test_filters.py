"""Filters against brute force, planted cases and odd rows."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa

from roadsense.llm import quality_neighbours, quality_rules
from roadsense.llm.decontaminate import find_contamination, remove_contaminated
from roadsense.llm.line_dedup import dedup_lines
from roadsense.llm.personal_data import find_personal_data, mask_personal_data
from roadsense.llm.url_filter import Rule, judge_urls, keep_allowed

from .texts import ODD, documents, prose


def test_benchmark_passages_are_found_where_they_stand(spark):
    item, short = prose(7, 30), "only four Words here"
    passage = " ".join(item.split()[5:20])
    texts = [f"before {passage.upper()} after", " ".join(item.split()[:9]), f"x, {short}!", f"{item} . {passage}", *ODD]
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (1, item)], "item_id long, text string")
    docs = documents(spark, texts)
    found = [r.contamination for r in find_contamination(docs, benchmark).orderBy("doc_id").collect()]
    assert [(c.n_words, c.n_hit) for c in found[:4]] == [(17, 15), (9, 0), (5, 4), (45, 45)]
    assert [(m.item_id, m.item_word, m.doc_word, m.n_words) for m in found[0].matches][:1] == [("1", 5, 1, 15)]
    assert found[3].matches[0].n_words == 30 and not any(c.n_hit for c in found[4:])
    left = remove_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.count() == 1 + len(ODD)
    assert remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_a_benchmark_in_parts_gives_the_same_matches(spark):
    items = [(i, prose(50 + i, 25)) for i in range(12)]
    words = [text.split() for _, text in items]
    texts = [" ".join(words[0][:15] + words[5][3:20]), " ".join(words[i % 12][i % 5] for i in range(40)),
             " ".join(words[7] + words[7][:12]), *ODD]
    # An item that overlaps the first two where they meet.
    items.append((12, " ".join(words[0][8:15] + words[5][3:9])))
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), documents(spark, texts)
    whole, parts = ({r.doc_id: (r.contamination.n_words, r.contamination.n_hit, sorted(r.contamination.matches)) for r in find_contamination(
        docs, benchmark, max_words=size).collect()} for size in (10_000, 100))
    assert whole == parts and whole[docs.first().doc_id][1] == 32
    assert remove_contaminated(docs, benchmark, max_words=100).count() == remove_contaminated(docs, benchmark).count() == 1 + len(ODD)


def test_rules_in_parts_give_the_same_verdicts(spark):
    rules = [Rule(v, h, p) for v, h, p in [
        ("allow", "org", "/"), ("block", "org", "/a"), ("allow", "x.org", "/a"), ("block", "x.org", "/a"), ("allow", "y.x.org", "/a/b")]]
    urls = ["http://org/a", "http://org/", "https://x.org/ab", "https://y.x.org/a/bc", "http://y.x.org/a", "x.org", None, "http://com/"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    whole, parts = ([r.url_filter for r in judge_urls(pages, rules, max_rules=n).collect()] for n in (100, 2))
    assert whole == parts and [r.rule for r in whole[:5]] == ["org/a", "org/", "x.org/a", "y.x.org/a/b", "x.org/a"]
    assert whole[2].verdict == "block" and [r.verdict for r in judge_urls(pages, iter([]), default="block").select("url_filter.*").collect()] == ["block"] * 8


def test_columns_with_helper_names_are_kept(spark):
    names = ["judged", "best_rule", "spans", "LINE_KEYS", "line_doc", "more_matches"]
    docs = documents(spark, ["write to someone@example.org", *ODD]).selectExpr("*", "'http://a.org' AS url", *[f"'{n}' AS `{n}`" for n in names])
    for out in (keep_allowed(docs, [Rule("allow", "org")]), mask_personal_data(docs), dedup_lines(docs),
                remove_contaminated(docs, spark.createDataFrame([(1, "a b")], "item_id long, text string"))):
        assert out.columns == docs.columns and all(r[n] == n for r in out.collect() for n in names)


def test_longest_url_rule_wins(spark):
    rules = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("allow", "example.org", "/es/ok"),
             Rule("block", "com", "/a/"), Rule("allow", "com", "/a/")]
    urls = {"http://WWW.Example.org/es/x?y": ("example.org/es/", "block"), "https://example.org/es/okay/1": ("example.org/es/ok", "allow"),
            "http://example.org?q=/es/": (None, "allow"), "http://notexample.org/es/": ("org/", "allow"),
            "http://x.com/a/b": ("com/a/", "block"), "x.com/a/b": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = [r.url_filter for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert [(f.rule, f.verdict) for f in found] == list(urls.values())
    assert keep_allowed(pages, rules).count() == 6 and judge_urls(pages, []).where("url_filter.rule is null").count() == 8


def test_url_rules_equal_trying_every_rule(spark):
    """Made-up URLs and rules from a few labels and letters, and a segment of a million characters."""
    rng = random.Random(4)
    hosts = [".".join(rng.choices(["a", "b", "org"], k=rng.randrange(1, 4))) for _ in range(40)]
    paths = ["/" + "".join(rng.choices("ab/", k=rng.randrange(6))) for _ in range(40)]
    rules = [Rule(rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths)) for _ in range(60)]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}{'a' * rng.randrange(3)}" for _ in range(300)] + ["http://a/" + "ab" * 500_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def fits(rule: Rule, host: str, path: str) -> bool:
        return f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)

    for r in judge_urls(pages, rules).collect():
        host, path = urls[r.page_id][7:].split("/", 1)
        good = [x for x in rules if fits(x, host, f"/{path}")]
        best = max(good, key=lambda x: (x.host.count("."), len(x.path), x.verdict == "block"), default=None)
        assert (r.url_filter.rule, r.url_filter.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow"))


BASE_PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                 "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2]) + sum(digits[-1::-2])
        return 16 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_spans_equal_plain_patterns(spark):
    """Made-up texts from the characters that numbers and addresses are made of."""
    rng = random.Random(9)
    texts = ["".join(rng.choices("0123456789" * 3 + " -.+()@ae\u00e9", k=rng.randrange(200))) for _ in range(1500)]
    texts += ["4111 1111 1111 1111 " * 3, "x 4111111111111111\u00e9 4111-1111-1111-1111", *ODD]
    spans = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    for text, r in zip(texts, spans, strict=True):
        wanted = [(kind, *m.span()) for kind, pattern in BASE_PATTERNS.items() for m in re.finditer(pattern, text or "")
                  if passes(kind, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in BASE_PATTERNS] == wanted


def test_tables_of_numbers_take_seconds(spark):
    """A made-up text with 100,000 numbers; with time in the square of their count it would take minutes."""
    text = " | ".join(f"{i % 10_000}.5" for i in range(100_000))
    begun = time.monotonic()
    assert find_personal_data(documents(spark, [text + " a@b.org"])).first().spans[0].kind == "email"
    assert time.monotonic() - begun < 60


def test_personal_data_with_places_and_checks(spark):
    """Addresses and numbers are made up."""
    texts = ["é mail a.b@c.example.com, _x@d.org", "1.2.3.4.5 and 300.1.1.1 at 001.2.3.255", "4111 1111 1111 1111 or 4111 1111 1111 1112",
             "+1 (555) 010-9999, +1 2", "IBAN GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32", "phone 555 010-9999", *ODD, "7" * 30_000]
    docs = documents(spark, texts)
    found = [[(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in find_personal_data(docs).orderBy("doc_id").collect()]
    assert found[:6] == [[("email", "a.b@c.example.com"), ("email", "_x@d.org")], [("ip", "1.2.3.4"), ("ip", "001.2.3.255")],
                         [("card", "4111 1111 1111 1111")], [("phone", "+1 (555) 010-9999")],
                         [("iban", "GB82 WEST 1234 5698 7654 32")], [("local_phone", "555 010-9999")]]
    assert not any(found[6:])
    masked = mask_personal_data(docs).orderBy("doc_id").collect()
    assert masked[0].text == "é mail <email>, <email>" and [r.text for r in masked[6:]] == texts[6:]


def test_bank_accounts_end_where_their_country_has_it(spark):
    """The accounts are published examples, the words around them made up."""
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"
    wanted = {f"{german} BIC COBADEFFXXX": [german], f"pay {german} EUR 500": [german], f"{british} 3000 EUR": [british],
              f"{norwegian} {german} {british}": [norwegian, german, british], f"NO12 {german} OK": [german],
              f"AB12 {german}": [german], f"{german}0 or X{german}": [], "DE89 3704 0044 0532 0130 01 BIC": []}
    docs = documents(spark, list(wanted))
    found = find_personal_data(docs).orderBy("doc_id").collect()
    assert [[t[s.start:s.end] for s in r.spans if s.kind == "iban"] for t, r in zip(wanted, found, strict=True)] == [*wanted.values()]
    assert mask_personal_data(docs).where("doc_id = 0").first().text == "<iban> BIC COBADEFFXXX"


def count_words(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    passages = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    number = {p: 0 for p in passages}
    for p in passages:
        number[p] += 1
    repeated = {i + j for i, p in enumerate(passages) if number[p] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def labelled(spark):
    """Good prose, and two kinds of junk."""
    texts = [prose(i) if i % 4 else " | ".join(prose(i, 20).split()) if i % 8 else " ".join([f"w{i}"] * 60) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)], "doc_id long, quality int")
    return documents(spark, texts), labels


def test_quality_rules_learn_junk(spark):
    texts = [*ODD, "a b c d e f\na b c d e f\n x\nx\nx", "# a <b> | c"]
    assert [tuple(r.values())[:5] for r in quality_rules.count_text(pa.array(texts)).to_pylist()] == [*map(count_words, texts)]
    docs, labels = labelled(spark)
    rules = quality_rules.learn_from_labels(docs.where("doc_id < 400"), labels)
    judged = quality_rules.judge(docs.where("doc_id >= 400"), rules).join(labels, "doc_id")
    assert rules and judged.where("judged.kept <> (quality = 1)").count() == 0
    assert quality_rules.learn_from_labels(docs, labels.limit(0)) == []
    assert quality_rules.judge(documents(spark, ODD), []).where("judged.kept").count() == 2


def test_neighbours_tell_texts_of_one_shape_by_their_words():
    """Made-up texts whose words differ only in their letters."""
    good, bad = (["".join(chr(97 + (i * k + j * 7) % 26) for j in range(4)) for i in range(26)] for k in (1, 3))
    bad = [w[::-1] for w in bad]
    rng = random.Random(5)
    texts = pa.array([" ".join(rng.choices(bad if i % 2 else good, k=60)) for i in range(400)])
    labels = np.array([1 - i % 2 for i in range(400)])
    terms = np.concatenate([block for _, block in quality_neighbours.count_terms(texts[:300])])
    scores = quality_neighbours.Neighbours.fit(terms, labels[:300]).score(texts[300:]).to_numpy()
    assert ((scores >= 0.5) == labels[300:]).all()


def test_neighbours_score_held_out_documents(spark):
    docs, labels = labelled(spark)
    model = quality_neighbours.fit_neighbours(docs.where("doc_id < 400"), labels)
    scored = quality_neighbours.score_quality(docs.where("doc_id >= 400"), model).join(labels, "doc_id")
    assert scored.where("(score >= 0.5) <> (quality = 1)").count() <= 2
    odd = quality_neighbours.score_quality(documents(spark, ODD), model).orderBy("doc_id").collect()
    assert all(0 <= r.score <= 1 for r in odd) and odd[-1].score == odd[-2].score
    empty = quality_neighbours.fit_neighbours(docs, labels.limit(0))
    assert quality_neighbours.score_quality(docs, empty).where("score is not null").count() == 0
