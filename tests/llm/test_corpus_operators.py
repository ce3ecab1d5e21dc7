"""Text operators against plain Python versions and round trips, on small made-up rows.

All passwords, keys and tokens below are invented for these tests.
"""

from __future__ import annotations

import base64
import json
import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from ledgerline.llm import language_model, mixing, packing, quality, secret_scan, sharding
from ledgerline.llm.tokens import encoder

DOCS = "doc_id long, text string, source string, size long, target string, sequence_id int"


def _docs(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, source, 7, "x", 1) for i, text, source in rows], DOCS)


def _odd_rows():
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["ab", "cd", "ef", "gh"]) for _ in range(rng.randint(1, 60))), f"s{i % 4}") for i in range(60)]
    return rows + [
        (60, None, "s1"),
        (61, "", None),
        (62, " \t\n", None),
        (63, "long " * 30_000, "s2"),
        (5, rows[5][1], "s1"),
        (5, rows[5][1], "s1"),
        (None, "without id", None),
        (64, "  İ K \U0001f600 <|endoftext|>", "s3"),
    ]


# Language model


def test_base_scores_and_counts(spark):
    rows = _odd_rows()
    found = language_model.score_texts(_docs(spark, rows), "doc_id % 5 <> 1").collect()
    words = [(text or "").encode().lower().split() + [b"\n"] for _, text, _ in rows]
    seen = Counter(w for (i, _, _), ws in zip(rows, words) if i is not None and i % 5 != 1 for w in ws)
    total = sum(seen.values())
    expected = sorted(
        (str(i), len(ws), sum(seen[w] > 0 for w in ws), round(sum(log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in ws), 6))
        for (i, _, _), ws in zip(rows, words)
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert {r.train_tokens for r in found} == {total} and all(r.score < 0 for r in found)


def test_pairs_help_on_held_out_text(spark):
    rng = random.Random(1)
    after = {w: [rng.choice("abcdefghijkl") for _ in range(2)] for w in "abcdefghijkl"}

    def chain():
        words = ["a"]
        for _ in range(80):
            words.append(rng.choice(after[words[-1]]))
        return " ".join(words)

    found = language_model.score_texts(_docs(spark, [(i, chain(), "s") for i in range(100)]), "doc_id % 5 <> 1").where("not training")
    base, score = found.selectExpr("sum(base_score)", "sum(score)").first()
    assert score > base * 0.6


def test_no_training_text(spark):
    assert language_model.score_texts(_docs(spark, []), "true").collect() == []
    assert language_model.score_texts(_docs(spark, [(1, "a b", "s")]), "false").first().n_known == 0


# Packing


def _tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    with open(_tokenizer_path(), encoding="utf-8") as file:
        description = file.read()
    plain = Tokenizer.from_str(description)
    texts = ["two  spaces \n\n  end  ", "a\u0085b   c", "x\x1c\x1dy", "<|endoftext|>a<|endoftext|>", "it's I'LL ½² ٣", "", " ", "\r\n\tx", "日本 \U0001f600‍"]
    for text in texts:
        assert encoder(description).encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_packed_sequences(spark):
    rows = _odd_rows()
    found = packing.pack_documents(_docs(spark, rows), _tokenizer_path(), sequence=64, group_pieces=100).collect()
    places = {}
    for piece in found:
        places.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    with open(_tokenizer_path(), encoding="utf-8") as file:
        encode = encoder(file.read()).encode
    pieces = Counter()
    for i, text, _ in rows:
        ids = np.array([*encode(text or ""), 2], dtype="<u4")
        first = len(ids) % 64 or 64
        for n, cut in enumerate(range(first, len(ids) + 1, 64)):
            start = 0 if n == 0 else cut - 64
            pieces[i, n, start, cut - start, zlib.crc32(ids[start:cut])] += 1
    assert Counter((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in found) == pieces
    assert packing.pack_documents(_docs(spark, []), _tokenizer_path()).collect() == []


def test_local_search_saves_bins():
    lengths = np.random.default_rng(2).integers(300, 700, 3000)
    bins = packing.best_fit(lengths, 1024)
    better = packing.improve(bins, lengths, 1024)
    assert sorted(i for items in better for i in items) == list(range(3000))
    assert max(lengths[items].sum() for items in better) <= 1024
    assert len(better) <= len(bins)
    # 6 + 4, 5 + 5 needs a swap: best fit leaves three bins for these.
    assert len(packing.improve([[0, 2], [1], [3]], np.array([5, 6, 4, 5]), 10)) == 2


def test_local_search_reaches_every_bin():
    """Few lengths that fit together only in other ways than best fit puts them: 516 + 260 + 248, 2 * 264 + 2 * 248."""
    lengths = np.random.default_rng(4).permutation(np.repeat([516, 264, 260, 248, 248], 2000))
    bins = packing.improve(packing.best_fit(lengths, 1024), lengths, 1024)
    assert sorted(i for items in bins for i in items) == list(range(10_000))
    assert max(lengths[items].sum() for items in bins) <= 1024
    assert len(bins) == 3000


# Secrets


def _der(tag, content):
    size = bytes([len(content)]) if len(content) < 128 else bytes([0x82]) + len(content).to_bytes(2, "big")
    return bytes([tag]) + size + content


def test_secret_spans():
    rng = random.Random(8)
    key = _der(0x30, _der(2, b"\0") + _der(2, rng.randbytes(129)) + _der(2, b"\1\0\1") + _der(2, rng.randbytes(128)))
    broken = key[:-1] + b"xx"
    token = ".".join(base64.urlsafe_b64encode(part).decode().rstrip("=") for part in (json.dumps({"alg": "HS256"}).encode(), b'{"sub":"made up"}', rng.randbytes(20)))
    encoded = base64.b64encode(key).decode()
    wrapped = "\n".join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
    kinds = lambda text: [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.find_secrets(text)]
    assert kinds(f"é key: {encoded} end") == [("der_key", encoded)]
    assert kinds(f"key:\n{wrapped}\nend") == [("der_key", wrapped)]
    assert ("der_key", key.hex().upper()) in kinds(f"hex {key.hex().upper()}")
    assert kinds(base64.b64encode(broken).decode()) == []
    assert kinds(f"see {token}, eyJub3RhdG9rZW4.abcdef.abc") == [("signed_token", token)]
    ssh = base64.b64encode(b"".join(len(f).to_bytes(4, "big") + f for f in (b"ssh-ed25519", bytes(32)))).decode()
    assert kinds(f"ssh-ed25519 {ssh} me") == [("public_key", ssh)]
    assert kinds(f"{ssh}\n{ssh}\nwords") == [("public_key", ssh)] * 2
    public = base64.b64encode(_der(0x30, _der(0x30, _der(6, b"\x2a\x03")) + _der(3, bytes(90)))).decode()
    assert kinds(public) == [("public_key", public)]
    assert secret_scan._redacted(f"{public} password=abcdef", "-") == f"{public} -"


@pytest.mark.parametrize("filler", range(6))
def test_armoured_keys_of_any_length(filler):
    """Made-up keys; whether base64 ends in a padding or a full line depends on their length."""
    rng = random.Random(filler)
    field = lambda data: len(data).to_bytes(4, "big") + data
    der = _der(0x30, _der(0x30, _der(6, b"\x2a\x03")) + _der(4, rng.randbytes(160 + filler)))
    ssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(rng.randbytes(51)) + field(rng.randbytes(130 + filler))
    for data, kind in ((der, "der_key"), (ssh, "ssh_key")):
        for width in (64, 76, 4 * -(-len(data) // 3)):
            encoded = base64.b64encode(data).decode()
            body = "\n".join(encoded[i : i + width] for i in range(0, len(encoded), width))
            text = f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----\n"
            found = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.find_secrets(text)]
            assert found == [(kind, body)]


@pytest.mark.parametrize("size", [100, 160, 163, 400])
def test_keys_inside_other_formats(size):
    """Made-up keys as they stand in JSON, YAML, mail and source code."""
    encoded = base64.b64encode(_der(0x30, _der(2, b"\0") + _der(4, random.Random(size).randbytes(size - 5)))).decode()
    lines = [encoded[i : i + 64] for i in range(0, len(encoded), 64)]
    for between in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\n\t", "\n> ", "\n> > ", '"\n  "', '",\n  "', "' +\n  '", '\\n"\n  "', '\\n" +\n  "'):
        body = between.join(lines)
        text = f"-----BEGIN PRIVATE KEY-----{between}{body}{between}-----END PRIVATE KEY-----{between}"
        found = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.find_secrets(text)]
        assert found == [("der_key", body)], between
    other = "MI" + "x" * (len(encoded) - 2)
    assert [text[1] for text in secret_scan.find_secrets(f'["{other}", \n "{encoded}",\n "{other}"]')] == [3]


@pytest.mark.parametrize("size", [100, 163, 400, 1190])
def test_keys_whose_lines_are_joined_in_any_way(size):
    """Made-up keys; the same key with a wrong length inside is never reported."""
    data = _der(0x30, _der(2, b"\0") + _der(4, random.Random(size).randbytes(size - 5)))
    broken = data[:6] + bytes([data[6] ^ 1]) + data[7:]
    for between in ("", " ", "  ", "<br>", "<br />\n", "</p>\n<p>", "&#10;", "%0A", "\\u000a", " | ", "\n\n", "\n# "):
        for key in (data, broken[:-1]):
            encoded = base64.b64encode(key).decode()
            body = between.join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
            body = body.replace("+", "%2B") if between == "%0A" else body
            text = f"é -----BEGIN RSA PRIVATE KEY-----{between}{body}{between}-----END RSA PRIVATE KEY----- words"
            found = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.find_secrets(text)]
            assert found == ([("der_key", body)] if key is data else []), between
    encoded = base64.b64encode(data).decode()
    for between in (" ", "<br>", "\n"):
        body = between.join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
        assert [text[:2] for text in secret_scan.find_secrets(f"key {body}{between}end")] == [(4, 3)]
    file = f"-----BEGIN PRIVATE KEY-----\n{encoded}\n-----END PRIVATE KEY-----\n".encode()
    whole = base64.b64encode(file).decode()
    for text in (whole, "\n".join(whole[i : i + 76] for i in range(0, len(whole), 76))):
        assert secret_scan.find_secrets(f"tls.key: {text}\nkind: made up") == [(9, 3, 9 + len(text))]
    assert secret_scan.find_secrets(base64.b64encode(file.replace(b"M", b"N")).decode()) == []


def test_short_keys_and_tokens_after_an_escaped_line_break():
    """Made-up secrets: a key of 96 to 111 bytes, and a signed token."""
    for size in (96, 104, 111):
        key = base64.b64encode(_der(0x30, _der(2, b"\0") + _der(4, bytes(size - 5)))).decode()
        assert key.startswith("MG") and secret_scan.find_secrets(f"key {key} end") == [(4, 3, 4 + len(key))]
    token = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=") + ".e30.c2ln"
    assert secret_scan.find_secrets(f'"a\\n{token}"') == [(4, 5, 4 + len(token))]


def test_plain_patterns():
    kinds = lambda text: [(secret_scan.KINDS[k], a, b) for a, k, b in secret_scan.find_secrets(text)]
    assert kinds("API_KEY = 'abcdef' paſſword=abcdefg") == [("assign", 0, 17)]
    # A short value uses up its text, so nothing is found inside it.
    assert kinds("token=token:abcdef") == []
    assert kinds("x AKIA" + "Z" * 16 + " AKIAZ " + "0a" * 12) == [("access", 2, 22), ("hex", 29, 53)]
    assert kinds(None) == kinds("") == []


def test_redaction_keeps_everything_else(spark):
    docs = _docs(spark, [(1, "a password=abcdef0123456789abcdef0123 b", "s"), (2, None, None), (3, "clean", "s")])
    assert [r.text for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()] == ["a [secret] b", None, "clean"]
    assert secret_scan.redact_secrets(docs).columns == docs.columns


# Sharding


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(6)
    rows = [(i, "x" * int(rng.paretovariate(1.2) * 20) + str(i % 200), "s") for i in range(600)] + _odd_rows()
    rows = [row for row in rows if len(row[1] or "") < 3000]
    found = sharding.shard_documents(_docs(spark, rows), shards=7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    shards = {}
    for r in found:
        shards.setdefault(r.shard, []).append(r)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in shards.values())
    sizes = [sum(r.size for r in part) for part in shards.values()]
    assert len(shards) == 7 and max(sizes) - min(sizes) <= 20
    assert len({(r.text_crc32, r.shard) for r in found}) == len({r.text_crc32 for r in found})
    assert sharding.shard_documents(_docs(spark, [])).collect() == []


def test_many_levels_of_differencing(spark):
    from ledgerline.sources.tables import Workspace

    groups = spark.createDataFrame([(str(i), (i * 7919) % 1000 + 1) for i in range(3000)], "key string, size long")
    found = sharding.balanced_groups(groups, 5, Workspace(spark, "levels"), task_groups=100, fan_in=4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and found["key"].nunique() == 3000 and len(sizes) == 5 and sizes.max() - sizes.min() <= 10


# Mixing


def test_targets_share_what_others_cannot_take(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 100), (None, 1000), ("c", 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources, (5, 2, 1), 1.5, 2).collect()}
    # Weights in code-point order, null last: a 5, b 2, c 1, null 5; a and b reach twice their size.
    assert found == {"a": 200.0, "b": 200.0, "c": 0.0, None: 1400.0}


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(1, 50), ["a", "b", "c", None][i % 4]) for i in range(800)] + [(900, None, "a"), (901, "", "b"), (None, "v w", "a")]
    docs = _docs(spark, rows).withColumn("size", mixing.word_count(mixing.F.col("text")))
    mixed = mixing.mix_sources(docs, shards=5, shard_blocks=8)
    found = mixed.collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _, _ in rows)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.size * len(r.shards) for r in own) - own[0].target) <= 25
        assert own[0].source_size == sum(r.size for r in own)
    assert {s for r in found for s in r.shards} == set(range(5)) and max(len(r.shards) for r in found) <= 2
    again = mixing.mix_sources(docs, shards=5, shard_blocks=8)
    assert sorted((str(r.doc_id), r.shards) for r in again.collect()) == sorted((str(r.doc_id), r.shards) for r in found)
    repeated = docs.unionByName(docs.where("doc_id < 20"))
    dealt = Counter(tuple(r) for r in mixing.deal_mix(repeated, mixing.F.col("size")).collect())
    given = Counter(tuple(r) for r in repeated.collect())
    assert repeated.columns == mixing.deal_mix(repeated, mixing.F.col("size")).columns
    assert 700 < sum(dealt.values()) and all(n <= 2 * given[row] for row, n in dealt.items())
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_only_dealt_blocks_enter_the_mix(spark, monkeypatch):
    rows = [(i, "w " * (1 + i % 9), "ab"[i % 2]) for i in range(400)]
    docs = _docs(spark, rows).withColumn("size", mixing.word_count(mixing.F.col("text")))
    deal = mixing._split_blocks
    taken = lambda: {r.doc_id: r.shards for r in mixing.mix_sources(docs, shards=4, shard_blocks=8).collect()}
    everything = taken()
    monkeypatch.setattr(mixing, "_split_blocks", lambda *args: deal(*args).where("shard <> 2"))
    assert taken() == {i: [shard for shard in shards if shard != 2] for i, shards in everything.items()}
    assert any(2 in shards for shards in everything.values())


def test_tasks_of_a_mix_grow_with_its_rows():
    assert mixing.places_per_shard(1000, 16) == 8
    assert mixing.places_per_shard(10**10, 16) == 10**10 // (16 * mixing.PLACE_ROWS)


# Quality


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    good = lambda: " ".join("".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(rng.randint(1, 3))) for _ in range(80)) + "."
    rows = [(i, good() if i % 3 else good().upper().replace(" ", "!! "), "s") for i in range(900)]
    labels = [(i, int(i % 3 > 0)) for i in range(900)] + [(None, 1), (1, None)]
    return _docs(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int")


def test_quality_of_held_out_texts(spark, labelled):
    docs, labels = labelled
    model = quality.fit_quality_model(docs, labels.where("doc_id % 4 <> 2"))
    scored = docs.where("doc_id % 4 = 2").select("doc_id", quality.quality_score(quality.F.col("text"), model).alias("score")).collect()
    right = sum((r.score >= quality.ACCEPTED) == (r.doc_id % 3 > 0) for r in scored)
    assert right >= 0.97 * len(scored)
    odd = _docs(spark, _odd_rows()).select(quality.quality_score(quality.F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd)


def test_long_lines_teach_to_their_end(spark):
    docs = _docs(spark, [(i, f"{i} " + "x" * 9000 + f" late words {i}", "s") for i in range(8)])
    labels = spark.createDataFrame([(i, 1) for i in range(8)], "doc_id long, quality int")
    assert b" late words " in quality.fit_quality_model(docs, labels).good


def test_quality_with_few_or_no_labels(spark, labelled):
    docs, labels = labelled
    for some in (labels.limit(0), labels.where("doc_id < 6"), labels.where("quality = 1")):
        model = quality.fit_quality_model(docs, some)
        assert 0 <= docs.select(quality.quality_score(quality.F.col("text"), model).alias("s")).first().s <= 1
