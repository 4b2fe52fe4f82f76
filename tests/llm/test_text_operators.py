"""Text operators against brute force and the tokenizers' own libraries. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from logsift.llm import quality
from logsift.llm.languages import drop_unknown_languages, identify_languages, learn_languages
from logsift.llm.license_texts import LICENSES, NAMED
from logsift.llm.licenses import LicenseIndex, scan_licenses
from logsift.llm.mixing import SourceMix
from logsift.llm.packing import hilbert_key, pack_documents
from logsift.llm.pseudo_likelihood import PieceModel, learn_pieces, score_tokens, tokenize
from logsift.llm.simhash import drop_similar, simhash_groups
from logsift.llm.token_counts import count_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_tokens string, score int, count int"


def words(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def texts() -> list[str | None]:
    odd = ["", None, " ", "\n\n", "a", "é ß 日本語 ж", "<|endoftext|> x", "<s>▁ a</s>", "don't  stop\t\r\n", "x" * 5000, "  lead", "\x00 　   b"]
    near = words(1, 120)
    return [*odd, near, near, near.replace(" ", "  "), near.upper(), near + " end", *[words(i, 60 + i) for i in range(2, 30)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 7 else None, "kept", 1, 2) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[-1]], DOCS).repartition(3)  # the last row repeats


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_equal_the_library(docs, tokenizers):
    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    got = count_tokens(docs, file, ["doc_id", "text", "n_tokens"]).collect()
    assert len(got) == docs.count()
    assert all((r.n_tokens, r.n_bytes) == (len(library.encode(r.text or "")), len((r.text or "").encode())) for r in got)


def test_packed_pieces_join_to_the_documents(docs, tokenizers):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    library, unique = Tokenizer.from_file(file), docs.dropDuplicates()
    pieces = pack_documents(unique, file, length=64).toPandas()
    want = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 0] for r in unique.collect()}
    for key, ids in want.items():
        own = pieces[pieces.doc_id.isna() if key is None else pieces.doc_id == key].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids and set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = int(sequence.length.sum())
        assert total <= 64 and total & (total - 1) == 0
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()


def test_hilbert_curve_moves_one_step_at_a_time():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_text_statistics_by_their_definitions():
    rows = [*texts(), "a b c a b c", "x x x x", "\n a\na\na b\n a\n", "#a $|b"]
    got = quality.text_statistics(pa.array(rows, pa.string()))
    for i, text in enumerate(x or "" for x in rows):
        own, lines, places = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], {}
        for k in range(len(own) - 2):
            places.setdefault(tuple(own[k : k + 3]), []).append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(3)}
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(int(got[c][i]) for c in quality.COUNTS) == want


def test_quality_rules_reject_junk_and_keep_prose(spark):
    rng = random.Random(0)
    prose = [(i, words(i, rng.randint(60, 300)), "xx", f"s{i % 2}") for i in range(600)]
    junk = [(1000 + i, re.sub(" ", "%%% ", words(i, 80)), "xx", "s0") for i in range(30)]
    kept = {r.doc_id for r in quality.drop_low_quality(spark.createDataFrame(prose + junk, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {r[0] for r in prose}


def test_quality_rules_reject_a_symbol_for_every_two_words(spark):
    rng = random.Random(0)
    prose = [(i, words(i, rng.randint(60, 300)) + (" a & b" if i % 9 == 0 else ""), "xx", "s0") for i in range(400)]
    passage = [(500, words(500, 100) + " " + " ".join(words(500, 100).split()[:12]), "xx", "s0")]  # ordinary texts may repeat one
    junk = [(1000 + i, re.sub(r"( \S+) ", r"\1 | ", words(1000 + i, 120)), "xx", "s0") for i in range(30)]
    table = spark.createDataFrame(prose + passage + junk, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.drop_low_quality(table).collect()} == {r[0] for r in prose + passage}


def simhash_by_hand(rows: list[tuple[int, str]]) -> dict[int, tuple[str, int]]:
    prints = {}
    for key, text in rows:
        own = [w.encode().lower() for w in WORD.findall(text or "")]
        shingles = [b" ".join(own[k : k + 3]) for k in range(max(len(own) - 2, 1))] if own else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    return {k: (f"{prints[k]:016x}", group[k]) for k in prints}


@pytest.mark.parametrize("crowded", [50_000, 2])
def test_simhash_groups_equal_brute_force(spark, docs, crowded):
    keyed = docs.where("doc_id is not null").dropDuplicates()
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(keyed, crowded=crowded).collect()}
    assert got == simhash_by_hand([(r.doc_id, r.text) for r in keyed.collect()])


def test_one_row_of_each_similar_group_stays(docs):
    kept = drop_similar(docs).collect()
    groups = simhash_by_hand([(r.doc_id, r.text) for r in docs.where("doc_id is not null").dropDuplicates().collect()])
    assert sorted(r.doc_id for r in kept) == sorted({g for _, g in groups.values()}) and kept[0].__fields__ == docs.columns


def test_languages_on_held_out_texts(spark):
    alphabets = {"aa": "abcdef", "bb": "defghi", "cc": "ñéiouk"}
    rows = [(i, words(i, 40, letters), lang) for k, (lang, letters) in enumerate(alphabets.items()) for i in range(k * 100, k * 100 + 60)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 %", None), (902, "", "bb"), (903, "gih hig", None)], "doc_id long, text string, lang string")
    model = learn_languages(table.where("doc_id % 3 > 0"))
    got = {r.doc_id: r for r in identify_languages(table, model, ["doc_id", "lang"]).collect()}
    held_out = [r for i, r in got.items() if i < 900 and i % 3 == 0]
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.95 and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    kept = {r.doc_id: r.lang for r in drop_unknown_languages(table, model).collect()}
    assert set(kept) == set(got) - {900, 901, 902} and kept[903] == got[903].lang_pred


def test_license_passages_and_their_spans(spark):
    notice, whole = LICENSES["MIT notice"], LICENSES["Apache-2.0"]
    rows = [(1, f"é {notice}. {notice}!"), (2, words(1, 50) + " " + whole.replace("compliance", "full accord") + " x"), (3, None), (4, ""), (5, words(3, 400))]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in got] == [(1, "MIT notice"), (1, "MIT notice"), (2, "Apache-2.0")]
    assert [dict(rows)[r.doc_id][r.start : r.end] for r in got[:2]] == [notice] * 2 and 0.95 < got[2].coverage < 1


def test_whole_licenses_are_found_to_their_last_word():
    wanted = ["ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0 text", "GPL-2.0 text", "GPL-3.0 text", "LGPL-2.1 text", "LGPL-3.0 text", "MPL-2.0 text",
              "LGPL-3.0 notice", "LGPL-2.1-or-later"]
    rows = [f"{words(i, 30)} {LICENSES[name].strip()} {words(i + 50, 30)}" for i, name in enumerate(wanted)]
    got = LicenseIndex(LICENSES).find(pa.array(rows), 0.8)
    assert [(x[0], x[1], x[2]) for x in got] == [(i, name, 1.0) for i, name in enumerate(wanted)]
    assert all(rows[i][a:b].split()[-1].strip(".") == LICENSES[name].split()[-1].strip(".") for i, name, _, _, a, b in got)
    assert rows[0][: got[0][5]].endswith("PERFORMANCE OF\nTHIS SOFTWARE")


def test_notices_of_other_licenses_and_versions_are_not_mistaken():
    others = ["Released under the BSD License", "Released under the ISC License", "Licensed under the BSD License", "Licensed under CC BY 3.0",
              "Licensed under CC BY-SA 3.0", "Licensed under CC BY-ND 4.0", "Licensed under the Apache License, Version 1.1",
              "This work is licensed under the GNU Affero General Public License, version 1", LICENSES["GPL-2.0-or-later"].replace("version 2", "version 1")]
    assert LicenseIndex(LICENSES, NAMED).find(pa.array(others), 0.8) == []
    got = LicenseIndex(LICENSES, NAMED).find(pa.array([LICENSES[name] for name in NAMED]), 0.8)
    assert [(x[0], x[1], x[2]) for x in got] == [(i, name, 1.0) for i, name in enumerate(NAMED)]


def test_likelihood_prefers_the_order_of_the_corpus(spark, tokenizers):
    rng, file = random.Random(4), f"{tokenizers}/byte_bpe_50k.json"

    def sentence() -> str:
        return f" the {rng.choice(['old', 'young'])} {rng.choice(['farmer', 'sailor', 'doctor'])} went to the {rng.choice(['market', 'river', 'harbour'])} and bought {rng.choice(['two', 'three'])} baskets of fish."

    rows = [(i, "".join(sentence() for _ in range(30))) for i in range(60)]
    mixed = " ".join(rng.sample(rows[0][1].split(), len(rows[0][1].split())))
    odd = [(100, mixed), (101, None), (102, ""), (103, "日本語 ж"), (104, rows[0][1])]
    tokens = tokenize(spark.createDataFrame(rows + odd, "doc_id long, text string"), file, ["doc_id"])
    got = {r.doc_id: r for r in score_tokens(tokens, learn_pieces(tokens.where("doc_id < 100"))).collect()}
    assert len(got) == len(rows + odd) and got[0].per_token > got[100].per_token + 2
    assert got[0].log_likelihood == pytest.approx(got[0].per_token * got[0].n_tokens) and got[104].per_token == pytest.approx(got[0].per_token)
    whole = Tokenizer.from_file(file)
    assert all(got[i].n_tokens == len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in rows + odd)
    assert (got[101].log_likelihood, got[102].per_token) == (0, None) and got[103].per_token < got[0].per_token


def test_likelihoods_of_all_pieces_sum_to_one():
    model = PieceModel.start(np.random.default_rng(1).integers(0, 50, 300))
    line, places, first = model.sequence(pa.array([np.arange(40, dtype=np.uint16).tobytes(), b"", np.arange(9, dtype=np.uint16).tobytes()]))
    assert len(places) == 49 and first.tolist() == [0, 40, 40, 49]
    for step in range(20):
        model.train(line, places, 0.1)
    total = 0
    for piece in range(len(model.weights[3])):
        line[places[20]] = piece
        total += np.exp(model.score(line, places[20:21]))[0]
    assert total == pytest.approx(1, abs=1e-4)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, words(i, 5 + i % 20), s) for i, s in enumerate(["a"] * 900 + ["b"] * 60 + ["c"] * 300 + [None] * 40)] + [(5000, None, "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = SourceMix(table)
    got = mix.report().toPandas().merge(table.select("doc_id", "source").toPandas(), on="doc_id")
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by.target.sum() == pytest.approx(by["size"].sum()) and (by.target <= 3 * by["size"] + 1e-6).all()
    assert ((by.taken - by.target).abs() <= 13).all()
    assert mix.apply(table).where("text is not null").count() == int((got.taken / got["size"].clip(lower=1)).sum())
    assert SourceMix(table).report().toPandas().sort_values("doc_id").taken.tolist() == got.sort_values("doc_id").taken.tolist()


def test_empty_tables_give_empty_results(spark, tokenizers):
    none = spark.createDataFrame([], DOCS)
    tokens = tokenize(none, os.path.join(tokenizers, "byte_bpe_50k.json"), ["doc_id"])
    for found in (simhash_groups(none), drop_similar(none), quality.drop_low_quality(none), SourceMix(none).report(), scan_licenses(none),
                  identify_languages(none, learn_languages(none), ["doc_id"]), score_tokens(tokens, learn_pieces(tokens)),
                  pack_documents(none, os.path.join(tokenizers, "byte_bpe_50k.json"))):
        assert found.count() == 0


def test_neighbouring_notices_are_all_found(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    lesser = "Licensed under the Apache License 2.0"
    found = lambda text: [(r.start, r.end) for r in scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()]
    for parts in ([lesser, notice], [notice, lesser], [notice, notice, lesser, notice], [lesser, lesser]):
        for joint in (". ", " and also ", "\n\nfurther text stands here\n"):
            spans, at = [], 0
            for part in parts:
                spans.append((at, at + len(part)))
                at += len(part) + len(joint)
            assert found(joint.join(parts)) == spans
