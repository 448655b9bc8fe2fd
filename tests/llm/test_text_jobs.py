"""Text operators against brute force, exact round trips and held-out labels, on small invented rows."""

import base64
import hashlib
import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm import byte_bpe, chat, decontaminate, html_text, line_quality, sharding, simhash, text_rules, token_store, toxicity
from cohortflow.llm.jobs import RANK_FILE, WORD_TOKENIZER, tokenizer_file
from cohortflow.session import scratch_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size long, key string"


def prose(seed: int, words: int) -> str:
    """Made-up words with some punctuation and line breaks."""
    pick = random.Random(seed)
    out = []
    for _ in range(words):
        word = "".join(pick.choice(["ka", "lo", "mi", "ter", "su", "é", "ran", "vo", "del"]) for _ in range(pick.randint(1, 4)))
        out.append(word + pick.choice(["", "", "", ",", "."]))
    return re.sub(r"\. ", lambda m: pick.choice([". ", ".\n"]), " ".join(out))


def odd_texts() -> list[str | None]:
    """NULL, empty, blank, short, repeated and long texts."""
    long = prose(7, 20_000)
    return [None, "", " \t\n", "one", "Two words", "a b c d e", "😀 <|endoftext|> It's 12 o'clock\x00", "x" * 3000,
            prose(1, 200), prose(1, 200), prose(2, 300), prose(2, 300) + " more", long, "the same line\n" * 40]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "made up", None, 1, "k") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_round_trip_equals_a_public_tokenizer(spark, documents):
    ranks = byte_bpe.read_ranks(spark, tokenizer_file(RANK_FILE))
    assert ranks[base64.b64decode("IQ==")] == 0
    public = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = byte_bpe.model_bytes(ranks)
    rows = documents.select("text", byte_bpe.round_trip(F.col("text"), model).alias("trip"), byte_bpe.token_ids(F.col("text"), model).alias("ids"))
    for row in rows.collect():
        text = row["text"] or ""
        ids = public.encode_ordinary(text)
        assert row["ids"] == ids and row["trip"]["n_tokens"] == len(ids)
        assert row["trip"]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["trip"]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_token_store_returns_what_the_tokenizer_gives(spark, documents):
    with open(tokenizer_file(WORD_TOKENIZER)) as file:
        data = file.read()
    path = scratch_path(spark, "test_store")
    token_store.write_token_store(documents.repartition(5), path, data)
    found = {r["doc_id"]: r for r in token_store.read_token_store(spark, path).collect()}
    start, public = 0, Tokenizer.from_str(data)
    public.encode_special_tokens = True
    for doc_id, text in enumerate(odd_texts()):
        ids = np.array([*public.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        row = found.pop(doc_id)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        assert bytes(row["ids"]) == ids.tobytes()
        start += len(ids)
    assert not found


@pytest.mark.parametrize("split", [token_store.SPLIT_PATTERN, r"\S+"])
def test_word_encoder_equals_the_tokenizer_on_odd_characters(split):
    """Random strings, made up for this test, of marks that join the letter before, symbols, contractions and white space."""
    with open(tokenizer_file(WORD_TOKENIZER)) as file:
        data = file.read().replace(json.dumps(token_store.SPLIT_PATTERN), json.dumps(split))
    encoder, public = token_store.WordEncoder(data), Tokenizer.from_str(data)
    assert encoder.splits == (split == token_store.SPLIT_PATTERN)
    public.encode_special_tokens = True
    characters = "aAeEsStTrRvVlLmMdDHIk''.,=<>012   \t\n\réÉßµªº²½\xa0\xad\x85\x1c\x0b\x00‘’“”…—\u0338\u0331\u0301\u0307\u2003\u200bİſ\u212aΣς漢😀"
    pick = random.Random(11)
    texts = ["".join(pick.choices(characters[:45 if i % 3 else None], k=pick.randrange(50))) for i in range(3000)]
    expected = [np.array(public.encode(t, add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
    assert encoder.encode(pa.array([None, *texts])).to_pylist() == [b"", *expected]


def test_word_encoder_merges_a_word_once_whatever_stands_around_it():
    with open(tokenizer_file(WORD_TOKENIZER)) as file:
        encoder = token_store.WordEncoder(file.read())
    encoder.encode(pa.array(["harbour, harbour. (harbour) “harbour”", "harbour's\nharbour!"]))
    assert sorted(encoder.ids) == sorted(["harbour", ",", ".", "(", ")", "“", "”", "'s", "!"])


def test_token_store_of_an_empty_table(spark, documents):
    with open(tokenizer_file(WORD_TOKENIZER)) as file:
        data = file.read()
    path = scratch_path(spark, "test_store")
    token_store.write_token_store(documents.limit(0), path, data)
    assert token_store.read_token_store(spark, path).count() == 0


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(3)
    texts = odd_texts() + [prose(s, 30) for s in range(60)]
    for base in range(20, 40):  # near copies with one or a few words replaced
        words = texts[base].split(" ")
        for change in range(1, 4):
            words[pick.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = min(group[i], group[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["print"] % 2**64 == prints[row["doc_id"]]
        assert row["component_id"] == group[row["doc_id"]]
    kept = {r[0] for r in simhash.keep_one_per_group(docs).select("doc_id").collect()}
    assert kept == set(group)


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    one, two, three, four = (prose(900 + i, 60) for i in range(4))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, four), (5, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_per_group(docs).collect()]
    assert Counter(kept) == Counter([(1, one), (2, two), (None, three), (5, four)])


def test_columns_named_like_work_columns_do_not_clash(spark):
    names = ["key_id", "key_hash", "print", "special", "documents", "stays", "best", "places", "window_key", "label"]
    text = prose(70, 60)
    rows = [(i, t, *range(len(names))) for i, t in enumerate([text, text, None, prose(71, 60)])]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, " + ", ".join(f"{n} long" for n in names))
    assert sorted(r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()) == [0, 2, 3]
    assert simhash.keep_one_per_group(docs).columns == docs.columns
    benchmark = spark.createDataFrame([(0, text)], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [2, 3]


def test_links_across_cut_tiles_are_found(spark):
    pick = random.Random(5)
    values = {pick.getrandbits(64) for _ in range(150)} | {pick.getrandbits(40) for _ in range(150)}  # the latter crowd one group
    values |= {v ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for v in sorted(values)[::3]}
    values = sorted(v - (v >> 63 << 64) for v in values)
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "print long"), tile_rows=2)
    root = {r["node"]: r["root"] for r in simhash.connected(links).collect()}
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    assert pairs and all(root.get(a, a) == root.get(b, b) for a, b in pairs)
    linked = {v for pair in pairs for v in pair}
    assert {v for v in root if v not in linked} == set()


def test_near_duplicates_of_an_empty_table(spark, documents):
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_benchmark_passages(spark):
    items = [prose(100 + i, 40) for i in range(6)] + ["Only three words", "", None]
    near = items[1].split(" ")
    near[1] = "replaced"
    texts = [prose(1, 300) + " " + items[0].upper() + " " + prose(2, 50), " ".join(near), prose(3, 500),
             "so only three words here", None, "", items[2] + "\n" + items[3], " ".join(items[4].split(" ")[:15])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.find_benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (3, 6), (6, 2), (6, 3)}
    assert found[0, 0]["similarity"] == 1 and found[0, 0]["start_word"] == 300
    assert 0.8 <= found[1, 1]["similarity"] < 1
    kept = {r[0] for r in decontaminate.drop_contaminated(docs, benchmark).select("doc_id").collect()}
    assert kept == {2, 4, 5, 7}
    assert decontaminate.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_benchmark_passage_cut_at_the_start_of_a_document(spark):
    item = [f"word{i}" for i in range(40)]
    texts = [item[1:] + ["then", "more"], item[:2] + item[3:] + ["then", "more"], item[1:], ["before"] + item[1:], item[20:] + ["then"] * 30]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {0, 1, 2, 3}
    assert all(r["start_word"] == 0 for r in found.values())
    assert found[0]["similarity"] == pytest.approx(35 / 37)


def test_shards_are_near_equal_and_gapless(spark):
    texts = odd_texts()[:11] * 5 + ["one very common text"] * 300 + [prose(i, 40) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.assign_shards(docs, 6).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes, slots = Counter(), {}
    for row in rows:
        data = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert set(sizes) == set(range(6))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0), 6).count() == 0


# The chat turns below are made up for the test.
def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hello <|im_end|>"), (1, 2, "bob", "Hi"), (1, 3, "cy", None), (1, 4, "ann", "Bye"),
             (2, 0, "system", "No one speaks."), (None, 0, None, "Lost")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    views = {(r["conv_id"], r["speaker"]): r for r in rows}
    assert set(views) == {(1, "ann"), (1, "bob"), (1, "cy"), (None, "unknown")}
    ann = views[1, "ann"]
    assert [ann["text"][s["start"]:s["end"]] for s in ann["spans"]] == ["Hello < |im_end|><|im_end|>", "Bye<|im_end|>"]
    assert ann["text"].count("<|im_start|>assistant\n") == 2 and "<|im_start|>user name=bob\nHi<|im_end|>" in ann["text"]
    assert ann["text"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n")


def test_long_dialogues_go_on_in_segments(spark):
    turns = [(1, i, "ab"[i % 2], str(i)) for i in range(25)]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 10).collect()
    assert Counter(r["segment"] for r in rows) == {0: 2, 1: 2, 2: 2}
    assert sum(len(r["spans"]) for r in rows) == 25


# The chat turns below are made up for the test.
def test_later_segments_begin_with_rules_and_context(spark):
    turns = [(c, i, "ab"[i % 2], f"m{i}") for c in (1, None) for i in range(35)]
    turns = [(c, i, {0: "system", 12: "system", 29: "cy"}.get(i, role), text) for c, i, role, text in turns]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 10, 3).collect()
    said = {(r["conv_id"], r["segment"], r["speaker"]): [int(x) for x in re.findall(r"\nm(\d+)<", r["text"])] for r in rows}
    for conv in (1, None):
        assert said[conv, 0, "a"] == [*range(10)]
        assert said[conv, 1, "b"] == [0, *range(7, 20)]
        assert said[conv, 2, "cy"] == [0, 12, *range(17, 30)]
        assert said[conv, 3, "a"] == [0, 12, *range(27, 35)]
        assert (conv, 3, "cy") not in said
    assert sum(len(r["spans"]) for r in rows) == 2 * 33
    assert all(r["n_messages"] == (5 if r["segment"] == 3 else 10) for r in rows)
    trained = [r["text"][s["start"]:s["end"]] for r in rows for s in r["spans"]]
    assert Counter(trained) == {f"m{i}<|im_end|>": 2 for i in range(35) if i not in (0, 12)}


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>
<header class="site-header"><a href="/">Home</a></header><div id="cookie-notice">We use cookies.</div>
<div class="layout-{n}"><div class="post-body"><h1>{title}</h1><p>{first}<p>Fish &amp; chips,<br>caf&eacute;&nbsp;open.</p>
<form><label>Mail</label><input></form><script>if (a < b) write("<p>no</p>");</script><div class="advert">Buy now</div></div>
<aside>Other posts</aside><section id="comments"><p>{comment}</p></section></div><footer>&copy; 2020</footer></body></html>"""


def test_main_text_leaves_everything_around_it_out(spark):
    bodies = [prose(i, 60).replace("\n", " ") for i in range(5)]
    rows = [(i, f"https://a.example.com/{i}", PAGE.format(n=i, title=f"Title {i}", first=b, comment=prose(50 + i, 200 if i == 3 else 5)))
            for i, b in enumerate(bodies)]
    rows += [(5, None, None), (6, "not a url", ""), (7, "https://b.example.com/", "plain words only"), (8, "https://b.example.com/x", "<p>Open <b>end")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages).collect()}
    for i, body in enumerate(bodies):
        assert found[i] == f"Title {i}\n\n{' '.join(body.split())}\n\nFish & chips, café open."
    assert (found[5], found[6], found[7], found[8]) == ("", "", "plain words only", "Open end")
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("opening, end", [
    ('<div class="has-sidebar"><article class="post tag-search">', "</article></div>"), ('<div class="widget"><article class="promo">', "</article></div>"),
    ('<div class="widget">', "</div>"), ('<form id="page"><div>', "</div></form>"), ('<table><tr><td class="main-menu">', "</td></tr></table>")])
def test_names_around_the_article_do_not_hide_it(opening, end):
    body = " ".join(prose(1, 80).split())
    page = f'<body><div class="left-sidebar">Other posts</div>{opening}<p>{body}</p><div class="ad">Buy</div>{end}<div id="comments">{body * 3}</div></body>'
    assert [text for _, text, _ in html_text.read_blocks(page)] == [body]


def test_short_parts_beside_an_empty_article_stay_out():
    assert html_text.read_blocks('<div class="ad">Buy now</div><article></article>') == []


def test_pages_of_a_second_template_keep_their_article(spark):
    body = [" ".join(prose(i, 80).split()) for i in range(12)]
    page = '<div class="lead">{}</div><div><div class="links"><a href="/">{}</a></div><div class="story">{}</div></div>'
    rows = [(i, "https://a.example.com/", page.format(body[i], "More", "")) for i in range(9)]
    rows += [(9, "https://a.example.com/", page.format("Short teaser", body[0], body[9]))]
    rows += [(i, None, page.format("", "More", body[i])) for i in (10, 11)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages).collect()}
    assert all(body[i] in found[i] for i in range(12))


def test_votes_decide_near_ties():
    paths, weights = ["/article.a", "/article.b"], [100, 90]
    assert html_text.choose_container(paths, weights, ["/article.b", "/article.a"]) == "/article.b"
    assert html_text.choose_container(paths, [100, 20], ["/article.b"]) == "/article.a"


@pytest.mark.parametrize("page", [
    '<article><h1>Title</h1><p>The lead.</p><div class="body">{}</div></article>',
    '<main><h1>Title</h1><p>The lead.</p><ul><li>{}</ul></main><p>Beside it</p>',
    '<div class="page"><div><h1>Title</h1><p>The lead.</p></div><div class="body"><p>{}</div></div><div><a href="/">More of this site</a></div>'])
def test_headline_and_lead_beside_the_body_are_kept(spark, page):
    body = " ".join(prose(4, 80).split())
    pages = spark.createDataFrame([(1, "https://a.example.com/", page.format(body))], "page_id long, url string, html string")
    assert html_text.extract_main_text(pages).first()["text"] == f"Title\n\nThe lead.\n\n{body}"


def brute_repeats(words: list[str]) -> int:
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    return len({j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 5)})


def test_text_rules_count_as_stated(spark, documents):
    for row in documents.select("text", text_rules.text_rules(F.col("text")).alias("r")).collect():
        text, rules = row["text"] or "", row["r"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeats = brute_repeats(words)
        assert (rules["n_words"], rules["word_chars"]) == (len(words), sum(map(len, words)))
        assert rules["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert (rules["n_dup_lines"], rules["n_repeat_words"]) == (len(lines) - len(set(lines)), repeats)
        assert rules["base_failed"] == (len(words) < 10 or 100 * repeats > 20 * len(words))


def test_compression_bands_reject_both_ends():
    compress = text_rules.zstandard.ZstdCompressor(level=text_rules.LEVEL).compress
    kept = lambda text: text_rules.judge(text, compress)[-1]
    noise = random.Random(1)
    assert kept(prose(1, 100)) and kept(prose(2, 5000))
    assert not kept("".join(noise.choice("aaaaaaab ") for _ in range(6000)))  # mostly one letter
    assert not kept(" ".join(base64.b64encode(noise.randbytes(60)).decode() for _ in range(200)))


def test_the_end_of_a_text_is_judged_as_a_chunk():
    compress = text_rules.zstandard.ZstdCompressor(level=text_rules.LEVEL).compress
    good = prose(3, 2000).encode()[:4500].decode(errors="ignore")
    noise = random.Random(2)  # random characters made up for the test
    junk = " ".join(base64.b85encode(noise.randbytes(40)).decode() for _ in range(70))[:3500]
    assert text_rules.judge(good, compress)[-1]
    assert not text_rules.judge(good + " " + junk, compress)[-1]


def test_toxicity_learns_insults_but_not_identities(spark):
    # Invented insults stand in for toxic words.
    plain = [prose(i, 40) for i in range(200)]
    texts = [t + (" you grumbleface women." if i % 4 == 0 else " the women sing." if i % 20 == 1 else "") for i, t in enumerate(plain)]
    labels = [int(i % 4 == 0) for i in range(200)]
    model = toxicity.fit_toxicity(texts[:150], labels[:150])
    scores = toxicity.toxicity_scores(texts[150:], model)
    truth = np.array(labels[150:])
    assert scores[truth == 1].min() > toxicity.THRESHOLD > scores[truth == 0].max()
    a, b = toxicity.toxicity_scores(["Women sing in the park.", "Men sing in the park."], model)
    assert abs(a - b) < 0.05 and a < toxicity.THRESHOLD
    blank = toxicity.toxicity_scores(["", " "], model)
    assert ((0 <= blank) & (blank <= 1)).all()


def test_quality_separates_held_out_documents(spark, documents):
    # Deliberately corrupted texts stand for bad documents.
    good = [prose(i, 80) for i in range(100)]
    bad = [re.sub(r"\s", lambda m: "### " if i % 2 else " | ", prose(500 + i, 80)) for i in range(100)]
    texts, labels = [t for pair in zip(good, bad) for t in pair], [1, 0] * 100
    model = line_quality.fit_quality(texts[:140], labels[:140])
    scores = line_quality.quality_scores(texts[140:], model)
    assert scores[::2].min() > line_quality.THRESHOLD > scores[1::2].max()
    rows = documents.select(line_quality.quality_score(F.col("text"), model)).collect()
    assert all(0 <= r[0] <= 1 for r in rows)


def test_line_marginals_equal_enumeration():
    lines = line_quality.read_lines(["one two\n### $$$\nTHREE four", "alone here"])
    weights = np.random.default_rng(1).normal(size=(3, line_quality.FEATURES * line_quality.BINS))
    model = line_quality.QualityModel(*weights, 0.2, 1.3, 1.0, 0.0)
    odds = line_quality._emissions(lines, model)[:3]
    total, good = 0.0, np.zeros(3)
    for state in np.ndindex(2, 2, 2):
        weight = np.exp(odds @ state + model.same * sum(a == b for a, b in zip(state, state[1:])))
        total, good = total + weight, good + weight * np.array(state)
    assert np.allclose(line_quality.good_line_marginals(lines, model)[:3], good / total)


@pytest.mark.parametrize("fit", [toxicity.fit_toxicity, line_quality.fit_quality])
def test_classifiers_without_both_labels_still_score(fit):
    for texts, labels in (([], []), (["some text here"], [1])):
        model = fit(texts, labels)
        scores = (toxicity.toxicity_scores if fit is toxicity.fit_toxicity else line_quality.quality_scores)(["any text"], model)
        assert 0 <= scores[0] <= 1


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
    assert tokenizer_file("x", "/there") == "/there/x"


@pytest.mark.parametrize("name", ["comments", "post-comments", "user-comments", "article-comments", "comment-body", "comment-content", "blog-sidebar", "ad-slot"])
@pytest.mark.parametrize("inside", [True, False])
def test_parts_with_telling_names_are_left_out(spark, name, inside):
    part, body = f'<div class="{name}"><p>Great read, thanks for it!</p></div>', "Made-up words of the article. " * 8
    page = f"<body><div class='has-sidebar comments-open'><article><h1>Title</h1><p>{body}</p>{part if inside else ''}</article>{'' if inside else part}</div></body>"
    pages = spark.createDataFrame([(1, "https://a.example.com/", page)], "page_id long, url string, html string")
    assert html_text.extract_main_text(pages).first()["text"] == f"Title\n\n{body.strip()}"


def test_words_in_a_line_stay():
    page = '<article><p>The <span class="search">river</span> <b class="alert">rose</b> <a class="related" href="/">again</a>.</p></article>'
    assert [text for _, text, _ in html_text.read_blocks(page)] == ["The river rose again."]


def test_unclosed_tags_take_time_in_proportion():
    for tag in ("<div>", "<div class=sidebar>", "<p><b>", "</p><section></i>"):
        blocks = html_text.read_blocks(f"{tag}word " * 100_000)
        assert sum(text.count("word") for _, text, _ in blocks) in (0, 100_000)
        assert max((len(path) for path, _, _ in blocks), default=0) < 20_000
