"""Token alignment against a byte-by-byte one, on texts made up for the test."""

from __future__ import annotations

import collections
import hashlib
import io
import os
import shutil

import pytest
import sentencepiece
import tokenizers

from supportlens.llm import jobs, token_alignment

TEXTS = [
    "The quick brown fox jumps over the lazy dog, unbelievably often; antidisestablishmentarianism!",
    "The quick fox.  Two  spaces, tabs\tand\nline feeds \n\n end ",
    " leading space", "x", "", None, " ", "   ",
    "naïve café ÆØÅ 東京は大きい。 🙂🙂 ﬁne ½ ①", "a▁b marks", "<s> </s> <|endoftext|> <0x41> <unk>",
    "http://example.org/a?b=c&d=%20#e 1234567890 3.14159", "word " * 3000 + "end", "longwithoutspaces" * 500,
    "Ünïcödé é combining ​ zero width   hard space", "The quick fox.  Two  spaces, tabs\tand\nline feeds \n\n end ",
]


def _byte_letters():
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


def _spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends, at = [], 0
    for t in tokens:
        ends.append((at, at + len(t)))
        at += len(t)
    return ends


def _brute(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, out = _byte_letters(), []
    for text in texts:
        ids_a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = second.encode(text or "")
        a = [bytes(letters[c] for c in first.id_to_token(i)) for i in ids_a]
        pieces = [second.id_to_piece(i) for i in ids_b]
        b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        plain = (" " + (text or "")).encode()
        if not text or b"".join(a) != plain or b"".join(b) != plain:
            out.append((0, 0, 0, "", []))
            continue
        spans_a, spans_b = _spans(a), _spans(b)
        afters = [{e: k + 1 for k, (_, e) in enumerate(spans)} for spans in (spans_a, spans_b)]
        cuts = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups, low = [], (0, 0)
        for cut in cuts:
            high = tuple(after[cut] for after in afters)
            groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((ids_a, ids_b), low, high)))
            low = high
        links, j = [], 0
        for i, (s, e) in zip(ids_a, spans_a):
            while spans_b[j][1] <= s:
                j += 1
            k = j
            while k < len(spans_b) and spans_b[k][0] < e:
                links.append((i, ids_b[k]))
                k += 1
        out.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    counts = collections.Counter(pair for row in out for pair in set(row[4]))
    most = collections.defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(*r[:3], len(r[4]), sum(counts[p] == most[p[0]] for p in r[4]), sum(counts[p] for p in r[4]), r[3]) for r in out]


def _write(spark, folder, texts):
    rows = [(k, t, "extra") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, a string").repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))


def test_alignment_equals_a_plain_one(spark, tmp_path):
    _write(spark, str(tmp_path), TEXTS)
    got = {r[0]: tuple(r[1:]) for r in jobs.document_token_alignment(spark, str(tmp_path)).collect()}
    want = dict(enumerate(_brute(TEXTS)))
    assert got == want
    assert got[0][0] > 10 and got[4] == got[5] == (0, 0, 0, 0, 0, 0, "")


def test_alignment_of_real_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").orderBy("doc_id").collect()
    want = {d["doc_id"]: row for d, row in zip(docs, _brute([d["text"] for d in docs]))}
    assert {r[0]: tuple(r[1:]) for r in jobs.document_token_alignment(spark, sf001).collect()} == want


def test_alignment_of_an_empty_table(spark, tmp_path):
    _write(spark, str(tmp_path), [])
    assert jobs.document_token_alignment(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("options", [{"split_by_whitespace": False}, {"normalization_rule_name": "nmt_nfkc", "remove_extra_whitespaces": True}])
def test_alignment_with_other_piece_models(spark, tmp_path, monkeypatch, options):
    """One has pieces that span words, one rewrites some letters and spaces."""
    model = io.BytesIO()
    options = {"normalization_rule_name": "identity", "remove_extra_whitespaces": False} | options
    lines = ["the quick fox and the quick dog", "The quick fox jumps over the lazy dog", "over the lazy dog and the fox"] * 20
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(lines), model_writer=model, model_type="bpe", vocab_size=340, byte_fallback=True, hard_vocab_limit=False, minloglevel=2, **options
    )
    shutil.copy(jobs.tokenizer_file(), tmp_path)
    (tmp_path / "piece_bpe_32k.model").write_bytes(model.getvalue())
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    texts = [*lines[:3], *TEXTS]
    _write(spark, str(tmp_path), texts)
    want = dict(enumerate(_brute(texts)))
    assert {r[0]: tuple(r[1:]) for r in jobs.document_token_alignment(spark, str(tmp_path)).collect()} == want
    assert want[0][0] > 0


def test_tokenizers_run_once_over_each_word():
    with open(jobs.tokenizer_file(), encoding="utf-8") as f, open(jobs.tokenizer_file("piece_bpe_32k.model"), "rb") as g:
        tools = token_alignment.Aligner(f.read(), g.read())
    asked, encoder = [], tools.encoder

    class Recorder:
        def encode_ordinary(self, text: str) -> list[int]:
            asked.append(text)
            return encoder.encode_ordinary(text)

    tools.encoder = Recorder()
    first = tools.align(["one fish two fish", "red fish\n\nblue fish"])
    assert sorted(asked) == [" fish", " fish\n\nblue", " one", " red", " two"]
    assert tools.align(["one fish two fish", "red fish\n\nblue fish"]) == first and len(asked) == 5
