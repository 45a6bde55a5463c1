"""Corpus operators against brute force, exact round trips and held-out labels, with odd rows."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from civicpulse.llm import (
    decontaminate, html_extract, license_scan, packing, paragraph_dedup, quality_classifier,
    quality_rules, queries, secret_scan, url_filter,
)
from civicpulse.llm.components import connected_components

# The extra columns have names that the operators use for their own.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "text_key string, row string, score string, spans string, kept string, root string, length string")


def prose(seed: int, n: int) -> list[str]:
    """Made-up words in a fixed random order."""
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n)]


def table(spark, texts):
    """Documents numbered from 0; a pair gives the id as well."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, None, "host", None, *"abcdefg") for i, t in rows], SCHEMA)


ODD = [None, "", " \n ", "word", "é ü 漢字", "same text here", "same text here", (3, "word"), (None, "no id")]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {
        **{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200}


def test_repeated_passages_are_found_wherever_lines_break(spark):
    passages = [prose(i, 51 + i) for i in range(40)]
    texts, planted = [], []
    for i, passage in enumerate(passages):
        for copy in range(3):
            around = [f"{word}{copy}" for word in prose(1000 + i, 110 + i)]
            words = [*around[:30 + i], *passage, *around[30 + i:]]
            # One line, lines of 12 words, and lines with marks that cut the passage.
            gaps = [" " if copy == 0 or (n + i) % 12 else "\n" if copy == 1 else ".\n\n" for n in range(len(words))]
            texts.append("".join(w + gap for w, gap in zip(words, gaps)))
            planted.append(passage)
    short = " ".join(prose(7000, 45))
    texts += [" ".join(prose(5000 + i, 90)) + " " + short + " " + " ".join(prose(6000 + i, 90)) for i in range(30)]
    found = paragraph_dedup.repeated_passages(table(spark, texts)).collect()
    got = {r.doc_id: re.findall(r"\w+", texts[r.doc_id][r.start:r.end]) for r in found if r.remove or r.doc_id % 3 == 0}
    assert got == dict(enumerate(planted))
    assert {r.doc_id for r in found if r.remove} == {i for i in range(len(planted)) if i % 3}


def test_passages_that_differ_in_any_one_word_are_found(spark):
    texts = []
    for i in range(150):
        passage = prose(i, 55)
        at = 5 + i % 45
        changed = [*passage[:at], *[["other"], [], ["other", passage[at]]][i % 3], *passage[at + 1:]]
        texts += [" ".join([*prose(2000 + i, 60), *passage, *prose(3000 + i, 60)]),
                  " ".join([*prose(4000 + i, 60), *changed, *prose(5000 + i, 60)])]
    found = paragraph_dedup.repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in found if r.remove} == set(range(1, 300, 2))
    assert len({r.passage_id for r in found}) == 150 and {r.n_places for r in found} == {2}


def test_what_is_left_of_repeated_passages_holds_each_once(spark):
    a, b, c = (" ".join(prose(i, 60)) for i in range(3))
    monotonous = "la " * 5000
    texts = [a, f"{a} {b}", f"{c}\n{b}", f"{b} {c} {a}", monotonous, monotonous, None, ""]
    left = texts.copy()
    for r in sorted(paragraph_dedup.repeated_passages(table(spark, texts)).where("remove").collect(), key=lambda r: -r.start):
        left[r.doc_id] = left[r.doc_id][:r.start] + left[r.doc_id][r.end:]
    assert [t and t.strip() for t in left[:4]] == [a, b, c, ""]
    assert left[4] == monotonous and len(left[5].split()) < 50 and left[6:] == [None, ""]


def test_only_texts_that_share_a_band_are_compared(spark):
    texts = table(spark, [(i * 1024, f"text {i}") for i in range(2000)]).select("doc_id", "text")
    chains = spark.createDataFrame([(i * 1024, i % 7 * 1024) for i in range(1000, 1050)], "doc_id long, lead_id long")
    named = {i * 1024 for i in (*range(7), *range(1000, 1050))}
    kept = [r.doc_id for r in paragraph_dedup.compared_texts(texts, chains).collect()]
    assert named <= set(kept) and len(kept) == len(set(kept)) < 400
    assert paragraph_dedup.compared_texts(texts, chains.limit(0)).count() == 0


def test_places_of_spans_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    spans = {(int(d), bool(r), int(s), int(s), int(s + n), int(s + n))
             for d, r, s, n in zip(rng.integers(0, 30, 400), rng.integers(0, 2, 400), rng.integers(0, 60, 400), rng.integers(1, 9, 400))}
    rows = paragraph_dedup._placed(spark.createDataFrame(
        sorted(spans), "doc_id long, remove boolean, start long, first long, end long, last long")).collect()

    def begin(doc, start, kinds):
        near = [s for s in spans if s[0] == doc and s[1] in kinds]
        while earlier := [s[2] for s in near if s[2] < start < s[4]]:
            start = min(earlier)
        return start

    assert {(r.doc_id, r.remove, r.start) for r in rows} == {s[:3] for s in spans}
    assert all(r.place == begin(r.doc_id, r.start, [r.remove]) for r in rows)
    stretches = {(r.doc_id, begin(r.doc_id, r.start, [True, False])): r.stretch for r in rows}
    assert len(set(stretches.values())) == len(stretches)
    assert all(r.stretch == stretches[r.doc_id, begin(r.doc_id, r.start, [True, False])] for r in rows)


def test_least_places_equal_brute_force():
    pick = np.random.default_rng(1)
    for n in (46, 47, 91, 92, 300):
        ranks = pick.integers(0, 2**63, n, dtype=np.uint64)
        expected = [i + int(np.argmin(ranks[i:i + 46])) for i in range(n - 45)]
        assert paragraph_dedup.least_places(ranks, np.arange(n), 46).tolist() == expected


def test_bands_of_texts_do_not_depend_on_their_neighbours():
    pick = np.random.default_rng(2)
    texts = [pick.integers(0, 2**63, n, dtype=np.uint64) for n in (0, 49, 50, 51, 3, 400, 0, 120)]
    texts.append(np.tile(texts[4], 60))
    together = set(zip(*(x.tolist() for x in paragraph_dedup.paragraph_bands(np.concatenate(texts), [len(x) for x in texts]))))
    alone = {(i, at, band) for i, x in enumerate(texts)
             for _, at, band in zip(*(y.tolist() for y in paragraph_dedup.paragraph_bands(x, [len(x)])))}
    assert together == alone and {i for i, *_ in alone} == {2, 3, 5, 7, 8}


def test_benchmark_passages_with_replaced_words(spark):
    items = [prose(i, 30) for i in range(5)]
    leaked = [prose(90 + i, 40) + item[:14] + ["other"] + item[15:] + prose(70 + i, 40) for i, item in enumerate(items)]
    docs = table(spark, [" ".join(x) for x in [*leaked, *[prose(40 + i, 200) for i in range(9)]]])
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(docs, bench).collect()
    assert sorted(map(tuple, found)) == [(i, i, 29) for i in range(5)]
    assert {r.doc_id for r in decontaminate.remove_contaminated(docs, bench).collect()} == set(range(5, 14))


def test_masks_hit_every_passage_that_agrees_enough():
    masks = [(len(m), int(m, 2)) for m in decontaminate.MASKS]
    # Fewest replaced words that keep every mask from fitting, by the last words read (1: replaced).
    fewest = {0: 0}
    for n in range(1, 121):
        longer = {}
        for last, count in fewest.items():
            for replaced in (0, 1):
                seen = (last << 1 | replaced) & (1 << decontaminate.SPAN) - 1
                if not any(n >= size and not seen & mask for size, mask in masks):
                    longer[seen] = min(longer.get(seen, n), count + replaced)
        fewest = longer
        assert n < 13 or min(fewest.values()) > min(n - 13, n // 5)


def test_benchmark_passages_with_every_fifth_word_replaced(spark):
    items = [prose(i, n) for i, n in enumerate((16, 20, 60, 500))]
    leaked = [prose(90 + i, 40) + [w if at % 5 != 3 else "other" for at, w in enumerate(item)] + prose(70 + i, 40)
              for i, item in enumerate(items)]
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(table(spark, [" ".join(x) for x in leaked]), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.n_words) for r in found) == [(0, 0, 13), (1, 1, 16), (2, 2, 48), (3, 3, 400)]


def test_suffix_automaton_gives_the_longest_known_runs():
    pick = random.Random(3)
    for _ in range(300):
        known = [pick.choices("abcd", k=pick.randint(1, 8)) for _ in range(3)]
        runs = {tuple(s[i:j]) for s in known for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
        words = pick.choices("abcde", k=25)
        found = {at: length for at, _, length in license_scan.SuffixAutomaton(known).statistics(words)}
        for at in range(25):
            assert found.get(at, 0) == max(
                n for n in range(at + 2) if n == 0 or tuple(words[at + 1 - n:at + 1]) in runs)


def test_license_phrases_equal_a_plain_search(spark):
    texts = ["cc by cc BY General Public License", "All rights, reserved.", "general public", "Released under the MIT License."]
    found = license_scan.license_report(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in found] == [
        (3, 0, 4, "cc-by,gpl"), (1, 0, 0, "reserved"), (0, None, None, ""), (0, None, None, "")]
    assert found[3].labels == "mit"


def test_quality_counts_equal_brute_force(spark):
    pick = random.Random(4)
    texts = ["".join(pick.choices(["of", "fa", "é", "#", " ", " ", "\n", "\t", "\f"], k=pick.randint(0, 120))) for _ in range(300)]
    for r in quality_rules.judge_quality(table(spark, texts)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        lines = [x for x in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), texts[r.doc_id].count("#"), len(lines) - len(set(lines)), len(covered))


def test_lines_above_the_limit_are_removed_whatever_the_host_size(spark):
    own = [" ".join(prose(i, 60)) for i in range(60)]
    texts = [f"{own[i]}\n  Shared LINE of the site \nlast {i}" if i < 30 else own[i] for i in range(60)]
    texts += [("Shared line of the site\n" * 60) + str(i) for i in range(3)] + [None]
    more = [" ".join(prose(900 + i, 60)) for i in range(3000)]
    for docs in (table(spark, texts), table(spark, [*texts, *more])):
        kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs).where("doc_id < 64").collect()}
        assert [i for i in range(64) if not kept[i]] == [60, 61, 62, 63]
        cleaned = quality_rules.remove_common_lines(docs)
        found = {r.doc_id: r.text for r in cleaned.collect()}
        assert cleaned.columns == docs.columns and len(found) == docs.count()
        assert found[0] == f"{own[0]}\nlast 0" and found[40] == own[40] and found[61] == "1" and found[63] is None


def test_verdicts_come_with_texts_without_the_lines_above_the_limit(spark):
    own = [" ".join(prose(i, 60)) for i in range(30)]
    shared = " ".join(prose(99, 40))
    texts = [f"{shared}\n{text}" for text in own] + [f"{shared}\n" * 8 + own[0], None]
    found = {r.doc_id: r for r in quality_rules.judge_quality(table(spark, texts)).collect()}
    assert [found[i].text for i in range(32)] == [*own, own[0], ""]
    assert all(found[i].n_words == 100 and found[i].kept for i in range(30))
    assert not found[30].kept and not found[31].kept


def test_secret_ledger_scans_each_text_once(spark, scratch):
    # Made-up credentials.
    texts = ["é password=abcdef1 AKIA" + "A" * 16, "token=abc", "x" + "0f" * 12 + ".", "é password=abcdef1 AKIA" + "A" * 16]
    ledger = secret_scan.open_ledger(spark, f"{scratch}/ledger")
    found = secret_scan.find_secrets(table(spark, texts), ledger).select("row.doc_id", secret_scan.spans_text(F.col("spans"))).collect()
    first = "assign:2:18,access:19:39"
    assert sorted(map(tuple, found)) == [(0, first), (1, ""), (2, "hex:1:25"), (3, first)]
    assert ledger.read().count() == 3
    secret_scan.find_secrets(table(spark, [*texts, "new"]), ledger).count()
    assert ledger.read().count() == 4
    masked = secret_scan.mask_secrets(table(spark, texts), ledger).orderBy("doc_id").first().text
    assert masked == "é [assign] [access]"


def test_private_keys_are_masked_whole(spark, scratch):
    # Made-up key bodies.
    body = ["".join(random.Random(i).choices("ABCxyz019+/", k=64)) for i in range(400)] + ["Zz09+/aQ=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    texts = ["\n".join(["before", begin, *body, end, "after it"]),
             "\n".join(["before", begin, headers + body[0], *body[1:], end, "after it"]),
             "\n".join(["before", begin, *body, "after it"]),
             "\n".join(["before", begin, headers + body[0], *body[1:], "after it"]),
             "before\n" + "\\n".join([begin, *body, end]) + "\nafter it",
             "\n".join(["before", begin, *body[:3], "after it", begin, *body, end, "after it"]),
             f"before\n{begin}\nafter it"]
    ledger = secret_scan.open_ledger(spark, f"{scratch}/ledger")
    masked = [r.text for r in secret_scan.mask_secrets(table(spark, texts), ledger).orderBy("doc_id").collect()]
    once = "before\n[private_key]\nafter it"
    assert masked == [once] * 5 + [once + "\n[private_key]\nafter it", once]


def test_main_text_of_pages(spark):
    # Made-up pages with menus, notices and comments around the article.
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use <b>cookies</b></div><article><h1>Title {i}</h1><script>var t='</p>'</script>"
            "<p>One&nbsp;&amp; t<b>w</b>o {i}<p>three\n four<form>mail</form><p>Subscribe to our letter</p>"
            "<section id=comments>nice</section></article><footer>&copy;</footer></body></html>")
    rows = [(i, "https://a.example/x", page.replace("{i}", str(i))) for i in range(20)] + [(20, None, None), (21, "x", "plain text")]
    found = dict(html_extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    # The line that every page of the host repeats belongs to its template, as does "three four".
    assert found[3] == "Title 3 One & two 3"
    assert found[20] == "" and found[21] == "plain text"


def test_copies_of_a_page_are_no_template(spark):
    # Made-up pages: one host with copies of an article only, one with mostly copies.
    article = "<html><body><h1>Title {0}</h1><p>First part {0}</p><p>Second part {0}</p><a href='?session={1}'>Top</a></body></html>"
    rows = [(i, "https://a.example/x", article.format("A", i)) for i in range(30)]
    rows += [(30 + i, "https://b.example/x", article.format(max(0, i - 40), i)) for i in range(60)]
    found = dict(html_extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert all(found[i] == "Title A First part A Second part A Top" for i in range(30))
    # The link that every page of the second host repeats may be left out.
    assert all(found[30 + i].startswith("Title {0} First part {0} Second part {0}".format(max(0, i - 40))) for i in range(60))


def test_layout_classes_and_open_paragraphs_keep_the_article():
    def text(page):
        return html_extract.page_blocks(page)[1]

    for tag in ("body class='has-sidebar'", "body class='no-sidebar'", "body class=sidebar", "main id=share", "article class='ad x'", "div class='with-sidebar'"):
        assert text(f"<{tag}><p>kept</p></{tag.split()[0]}>") == ["kept"]
    assert text("<div><p class='ad'>Buy<p>one</p><p>two</div>") == ["one", "two"]
    assert text("<div><p class='ad'>Buy</div>one") == ["one"]
    assert text("<ul><li class='ad'>Buy<ul><li>this</ul>now<li>one</ul>two") == ["one", "two"]
    assert text("<article><p class=ad>Buy</article><p>menu</p><article>one</article>") == ["one"]
    assert text("<div class='ad'><p>a<div>b</div></div><p>one") == ["one"]
    assert text("<head><meta charset=x><body>one") == ["one"]


def test_comments_teasers_and_vague_class_names():
    def text(page):
        return html_extract.page_blocks(page)[1]

    story = "The story is longer than all that stands around it."
    for comment in ("<article class='comment'>nice</article></article>", "</article><article class='comment'>nice</article>"):
        assert text(f"<article>{story}{comment}") == [story]
    assert story in text(f"<div>{story}</div><article>teaser</article>")
    assert text("<article>a<div class='related-work'>b</div><div class='related-links'>c</div></article>") == ["a", "b"]


def test_unclosed_quotes_and_tags_take_linear_time():
    for part in ('<a "', '<a ="', "<a ='\"", '<a "<a ">'):
        start = time.monotonic()
        html_extract.page_blocks(part * 250_000)
        assert time.monotonic() - start < 10
    assert html_extract.page_blocks('<p title="a > b">one</p><p title=">two</p>')[1] == ["one", "two"]


def test_templates_remove_what_no_word_list_names(spark):
    # Made-up pages: the box has no telling name, but every page of the host repeats it.
    page = "<div class='q7'><p>Call our office</p><p>Open all day</p></div><p>Story {0} about {0} things.</p>"
    rows = [(i, "https://a.example/x", page.format(f"n{i}")) for i in range(20)]
    found = html_extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert html_extract.page_blocks(rows[3][2])[1][0] == "Call our office"
    assert {r.text for r in found} == {f"Story n{i} about n{i} things." for i in range(20)}


def test_url_rules_and_listed_urls(spark):
    urls = ["https://A.example.org/es/1?x", "http://b.org/", "http://org.net/de/", "http://x.com/fr/1", "http://www.bad.net/a/#t",
            "http://bad.net/b", None, "no scheme", "http://notorg"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("https://bad.net/a",), (None,)], "url string")
    found = url_filter.judge_urls(pages, listed).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "allow", "allow", "block", "allow", "allow", "allow", "allow"]
    assert [r.rule for r in found][:4] == ["example.org/es/", "org/", None, "com/fr/"]
    assert (found[0].host, found[0].path) == ("a.example.org", "/es/1")


def test_packed_tokens_rebuild_every_text(spark, data_root):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = queries.read(spark, f"{data_root}/sf0.001", "documents")
    packed = packing.pack_pieces(packing.tokenize_pieces(docs)).toPandas()
    for doc in docs.collect():
        ids = b"".join(packed[packed.doc_id == doc.doc_id].sort_values("piece").ids)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
    sizes = packed.groupby("sequence_id").length.sum()
    assert sizes.max() <= 1024 and len(sizes) <= 1.02 * packed.length.sum() / 1024 + 1


def test_special_tokens_in_texts_are_single_tokens(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["one<|endoftext|>two  <|endoftext|> \n<|endoftext|>", "<|endoftext|>", "<|endoftext|", "a  <|endoftext|><|endoftext|>b"]
    for piece in packing.tokenize_pieces(table(spark, texts)).collect():
        expected = tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected, 2]


def test_texts_of_a_million_equal_characters_are_encoded(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "a" * 1_000_000]
    pieces = packing.tokenize_pieces(table(spark, texts)).toPandas().sort_values(["doc_id", "piece"])
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == i].ids), "<u4")
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    bins, offsets = packing.best_fit(lengths, capacity=100, max_documents=3, max_cost=6000)
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and ((own**2).sum() <= 6000 or len(own) == 1)


def test_classifier_agrees_with_held_out_labels(spark, data_root):
    scores = queries.quality_scores(spark, f"{data_root}/sf0.01").where("held_out")
    labels = queries.read(spark, f"{data_root}/sf0.01", "labels")
    right = scores.join(labels, "doc_id").select((F.col("predicted") == F.col("quality")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.93
    assert zlib.crc32(b"12") % 5 == spark.range(12, 13).select(quality_classifier.fold(F.col("id"))).first()[0]


def test_pipeline_returns_packed_documents(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    known = queries.read(spark, f"{data_root}/sf0.001", "documents").count()
    assert 0.3 * known < packed.select("doc_id").distinct().count() <= known
