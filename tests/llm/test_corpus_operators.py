"""Corpus operators against plain Python, exact round trips or held-out labels, on odd rows too."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratecraft.llm import (bpe, chat, decontamination, language_id, near_duplicates, passages,
                           quality, secrets, sharding)
from tests.llm.conftest import invented_text

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def documents(spark, texts, **columns):
    """Documents with ids from 0 and two columns named like results, which must not matter."""
    rows = [(i, t, "clash", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int")


def edited(text: str, at: int, word: str = "changed") -> str:
    words = text.split(" ")
    words[at] = word
    return " ".join(words)


def test_benchmark_hits_equal_a_plain_search(spark, odd_texts):
    passage = invented_text(9, 25)
    texts = [*odd_texts, "before " + passage.upper().replace(" ", ", ") + " after",
             " ".join(passage.split()[5:15]), " ".join(passage.split()[5:14]), "tiny item here"]
    items = [("7", passage), ("10", passage), ("a", "Tiny item"), (None, "one two"), ("e", None), ("f", "")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    plain = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for size in (16 << 20, 10):  # in one part, and in a part for each item
        found = {r.doc_id: r for r in decontamination.benchmark_hits(
            documents(spark, texts), bench, part_bytes=size).collect()}
        for i, text in enumerate(texts):
            words, hit, owners = plain.findall((text or "").translate(LOWER)), set(), set()
            for name, item in items:
                own = plain.findall((item or "").translate(LOWER))
                k = min(10, len(own))
                windows = {tuple(own[j:j + k]) for j in range(len(own) - k + 1)} if k else set()
                for j in range(len(words) - k + 1):
                    if tuple(words[j:j + k]) in windows:
                        hit.update(range(j, j + k))
                        owners.add(name)
            assert (found[i].n_words, found[i].n_hit) == (len(words), len(hit))
            assert found[i]["items"] == sorted(owners - {None})


def test_repeated_passages_equal_a_plain_search(spark, odd_texts):
    passage = invented_text(3, 120)
    texts = [*odd_texts, invented_text(4, 30) + " " + passage, passage + " " + invented_text(5, 70),
             edited(passage, 60), " ".join(passage.split()[:49]), passage]
    found = {r.doc_id: r for r in passages.remove_repeated_passages(documents(spark, texts)).collect()}
    seen: set = set()
    for i, text in enumerate(texts):
        words = SPACED.findall(text or "")
        windows = [tuple(words[j:j + 50]) for j in range(len(words) - 49)]
        gone = {k for j, w in enumerate(windows) if w in seen for k in range(j, j + 50)}
        seen.update(windows)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(words), len(gone), kept)


def test_near_duplicate_groups_equal_all_pairs(spark, odd_texts):
    base = invented_text(6, 200)
    chain = [base]
    for at in range(5, 200, 6):
        chain.append(edited(chain[-1], at))
    texts = [*odd_texts, *chain, *(edited(base, at) for at in range(0, 190, 9)), "One TWO"]
    sets = []
    for text in texts:
        words = SPACED.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicate_groups(documents(spark, texts), 3, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_one_row_per_group_stays_with_null_and_repeated_ids(spark):
    one, two, three = (invented_text(60 + i, 80) for i in range(3))
    rows = [(None, one), (None, two), (5, two), (7, three), (7, three), (9, edited(three, 0))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, one), (5, two), (7, three)])


def test_token_ids_equal_the_library_and_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, vocab = Tokenizer.from_file(path), bpe.vocabulary(path)
    texts = [*odd_texts, "don't we'll 's 'llx  I'M\r\n y's", "  two  gaps ", "12ab३", "aaabaaab" * 9]
    encoded = bpe.encode_texts(documents(spark, texts), vocab, keep=["doc_id"])
    for r in encoded.collect():
        expected = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert [int.from_bytes(r["ids"][i:i + 4], "little") for i in range(0, len(r["ids"]), 4)] == expected
    for r in bpe.decode_texts(encoded, vocab).collect():
        assert r.decoded == (texts[r.doc_id] or "")


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(6000).withColumnRenamed("id", "doc_id")
    tree = sharding.even_tree(3, 2, 4)
    both = sharding.shard_of(sharding.shard_of(docs, tree), sharding.with_new_shard(tree), into="grown")
    rows = both.collect()
    assert {r.grown for r in rows if r.grown != r.shard} == {24}
    assert min(Counter(r.shard for r in rows).values()) > 150
    slots = sharding.number_slots(both.select("doc_id", "shard"), 24).groupBy("shard").agg(
        F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert all(r.slots == list(range(len(r.slots))) for r in slots)


def test_a_changed_weight_moves_rows_only_across_that_region(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    before = sharding.even_tree(3, 1, 2)
    after = (*before[:2], (((4, 1.0), (5, 3.0)),))
    rows = sharding.shard_of(sharding.shard_of(docs, before), after, into="moved").collect()
    assert all(r.moved in (4, 5) for r in rows if r.moved != r.shard)


def test_language_of_held_out_texts(spark, odd_texts):
    sounds = {"aa": "ba lo mi ne", "bb": "krz szt wich gra", "cc": "ñu ció ez llá"}
    import random
    draw = random.Random(1)
    rows = [(i, " ".join("".join(draw.choices(sounds[k].split(), k=2)) for _ in range(20)), k)
            for i, k in enumerate(draw.choices(list(sounds), k=300))]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.fit_languages(known.where("doc_id < 200"))
    found = language_id.identify_language(known.where("doc_id >= 200"), trees).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 99
    odd = {r.doc_id: r for r in language_id.identify_language(documents(spark, odd_texts), trees).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and 0 <= odd[3].score <= 1
    nothing = language_id.fit_languages(known.limit(0))
    assert {r.lang_pred for r in language_id.identify_language(known, nothing).collect()} == {"und"}


#: Credentials made up for this test.
MADE_UP_SECRETS = ["password=abc123xyz", "Token : 'a1b2c3d4e5f6'", "AKIA" + "Q7" * 8, "0af3" * 8,
                   "secret=token:abcdefgh", "AKIA12", "é api_key = \"zz/zz+zz==\""]


def test_secret_spans_equal_the_patterns(spark, odd_texts):
    texts = [*odd_texts, *MADE_UP_SECRETS, " and ".join(MADE_UP_SECRETS)]
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    found = {r.doc_id: r.secrets for r in secrets.scan_secrets(documents(spark, texts), None).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        spans = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text)
                  if len(m[0]) >= 20]
        spans += [(m.start(), "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        order = ["assign", "access", "hex"]
        assert [(s.start, s.kind, s.end) for s in found[i]] == sorted(
            spans, key=lambda s: (s[0], order.index(s[1])))
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(documents(spark, texts), None).collect()}
    assert masked[0] is None and masked[len(odd_texts)] == "[secret]"
    assert masked[len(odd_texts) + 6] == "é [secret]\""


def test_network_finds_keys_that_no_pattern_covers():
    import random
    draw = random.Random(2)
    key = lambda n: "".join(draw.choices("ABCDEFGHJKMNPQRSTUVWXYZ23456789abcdefghkmnpq", k=n))
    secret = [secrets.view(b"the key " + key(40).encode(), 8, 48) for _ in range(300)]
    number = [secrets.view(b"call " + str(draw.randrange(10 ** 17, 10 ** 18)).encode(), 5, 23)
              for _ in range(300)]
    network = secrets.CharacterNetwork()
    import numpy as np
    classes, labels = secrets._classes(secret + number), np.arange(600) < 300
    network.fit(classes[::2], labels[::2])
    network.calibrate(classes[1::4], labels[1::4], 0.98)
    likely = network.probability(classes[3::4]) >= network.threshold
    assert (likely == labels[3::4]).mean() > 0.95


def _network_for_the_letter_q() -> secrets.CharacterNetwork:
    network = secrets.CharacterNetwork()
    network.filters[:], network.output[:], network.offset[:] = 0, 0, -5
    network.filters[0, ord("Q") - 0x1F, 0], network.output[0] = 10, 1
    return network


def test_network_reads_the_end_of_a_long_candidate(spark):
    path = "data/part7/" * 9
    texts = [f"see {path}Q7xkQ2", f"see {path}", f"see Q{path}"]  # the key is made up
    found = secrets.scan_secrets(documents(spark, texts), _network_for_the_letter_q()).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found} == {
        0: [("model", 4, len(texts[0]))], 1: [], 2: [("model", 4, len(texts[2]))]}


def test_threshold_keeps_the_recall_when_classes_overlap():
    network = _network_for_the_letter_q()
    views = [secrets.view(t, 0, 16) for t in (b"Q" * 16, b"7" * 16)]  # made-up keys
    classes = secrets._classes(views * 20 + views[1:] * 60)
    import numpy as np
    labels = np.arange(100) < 40
    network.calibrate(classes, labels, 0.98)
    assert (network.probability(classes)[labels] >= network.threshold).mean() >= 0.98


def test_text_statistics_and_bands(spark, odd_texts):
    junk = " ".join(w + "$$$" for w in invented_text(50, 200).split())
    texts = [*(invented_text(200 + i, 150) for i in range(60)), *odd_texts, junk]
    rows = [(i, t, None if i % 5 == 0 else "xx") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for r in quality.judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words = SPACED.findall(text)
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(triples)
        again = {i + k for i, t in enumerate(triples) if count[t] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text)))
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert r.base_failed == failed and not (failed and r.kept)
        if r.doc_id < 60:
            assert r.kept
    assert not r.kept or r.doc_id != len(texts) - 1


def test_folded_messages_render_and_read_back(spark):
    text = "</s>[INST] a\\|end|> <|user|>\n é"  # markers made up to confuse the template
    events = [(1, 0, 0, 0, "start", "user", "draft"), (1, 0, 0, 1, "delta", None, " x"),
              (1, 0, 0, 2, "edit", None, text), (1, 0, 0, 3, "delta", None, "!"),
              (1, 1, 0, 0, "start", "assistant", "no"), (1, 1, 0, 1, "regenerate", None, None),
              (1, 1, 0, 2, "delta", None, text), (1, 2, 0, 0, "start", "user", "gone"),
              (1, 2, 0, 1, "delete", None, None), (2, 0, 0, 0, "start", None, None)]
    log = spark.createDataFrame(events, "conv_id long, turn int, message int, seq int, kind string, "
                                        "role string, text string")
    rendered = chat.render_messages(chat.fold_events(log))
    found = {(r.conv_id, r.turn): chat.read_message(r.formatted) for r in rendered.collect()}
    assert found == {(1, 0): ("user", text + "!"), (1, 1): ("assistant", text), (2, 0): ("", "")}
    first = {r.conv_id: r for r in chat.conversation_digests(rendered).collect()}[1]
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert (first.n_turns, first.loss_chars, first.loss_sha256, first.turns_sha256) == (
        2, len(text), digest(text), digest(f"user\n{text}!\nassistant\n{text}\n"))


@pytest.mark.parametrize("name", ["passages", "near", "quality", "bpe", "bench", "secrets", "shards"])
def test_empty_tables_give_empty_results(spark, name):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    bench = spark.createDataFrame([], "item_id string, text string")
    found = {"passages": lambda: passages.remove_repeated_passages(docs),
             "near": lambda: near_duplicates.near_duplicate_groups(docs),
             "quality": lambda: quality.judge_quality(docs),
             "bpe": lambda: bpe.encode_texts(docs, bpe.vocabulary()),
             "bench": lambda: decontamination.benchmark_hits(docs, bench),
             "secrets": lambda: secrets.scan_secrets(docs, secrets.learn_secrets(docs)),
             "shards": lambda: sharding.number_slots(sharding.shard_of(
                 docs.select("doc_id"), sharding.even_tree(1, 1, 2)), 2)}[name]()
    assert found.count() == 0
