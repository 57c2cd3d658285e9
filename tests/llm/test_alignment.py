import hashlib
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from meterbook.llm import alignment, bpe
from tests.llm.samples import ODD_TEXTS, documents, prose


def _expected(texts):
    """Figures of each text, by comparing every token with every token of the other side nearby."""
    known = Tokenizer.from_file(bpe.default_tokenizer())
    known.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=alignment.default_pieces())
    alphabet = bpe._byte_alphabet()
    written = {k: bytes(alphabet[c] for c in t) for t, k in known.get_vocab().items() if t != "<|endoftext|>"}

    def piece(k):
        own = pieces.id_to_piece(k)
        return bytes([int(own[3:5], 16)]) if pieces.is_byte(k) else own.replace("▁", " ").encode()

    def spans(tokens):
        ends, at = [], 0
        for t in tokens:
            ends.append((at, at := at + len(t)))
        return ends

    rows, counts = [], Counter()
    for text in texts:
        a, b = (known.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        parts = [written[k] for k in a], [piece(k) for k in b]
        if any(b"".join(p) != b" " + (text or "").encode() for p in parts):
            a, b, parts = [], [], ([], [])
        a_spans, b_spans = map(spans, parts)
        links, low = [], 0
        for i, (start, end) in enumerate(a_spans):
            while b_spans[low][1] <= start:
                low += 1
            j = low
            while j < len(b) and b_spans[j][0] < end:
                links.append((a[i], b[j]))
                j += 1
        shared = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        sides, done = [], [0, 0]
        for cut in shared:
            group = []
            for side, (ids, own) in enumerate(((a, a_spans), (b, b_spans))):
                stop = done[side]
                while stop < len(ids) and own[stop][1] <= cut:
                    stop += 1
                group.append(",".join(map(str, ids[done[side] : stop])))
                done[side] = stop
            sides.append("|".join(group))
        rows.append((len(a), len(b), len(shared), links, hashlib.sha256(";".join(sides).encode()).hexdigest() if a else ""))
        counts.update(links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(na, nb, ng, len(ls), sum(counts[x] == best[x[1]] for x in ls), sum(counts[x] for x in ls), sha) for na, nb, ng, ls, sha in rows]


def _texts():
    draw = random.Random(4)
    parts = ["a", "b ", " cd", "\n", "  ", "é", "12", "'s", "<|endoftext|>", "<s>", "!", "\t", "\U0001f600", "訓練", "ing", " ", "é"]
    made = ["".join(draw.choices(parts, k=draw.randrange(800))) for _ in range(30)]
    return [*ODD_TEXTS, *made, "a ▁ mark that one side cannot give back", "<|endoftext|></s><unk><0x41>", "nul \0 byte", " ".join(prose(2, 500)), " ".join(prose(2, 500))]


def test_figures_equal_a_plain_comparison(spark):
    texts = _texts()
    table = documents(spark, texts).repartition(3)
    found = alignment.link_figures(table, bpe.default_tokenizer(), alignment.default_pieces()).collect()
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert {r.doc_id: tuple(r[c] for c in columns) for r in found} == dict(enumerate(_expected(texts)))


def test_chains_of_tokens_that_never_end_together_are_one_group():
    n = 1000  # one side ends at every even offset, the other at every odd one, both at the end
    a, b = np.arange(2, 2 * n + 1, 2), np.append(np.arange(1, 2 * n, 2), 2 * n)
    found = lambda a, b: alignment.groups(a, b, np.searchsorted(b, a))
    left, right = found(a, b)
    assert not left.any() and not right.any()
    left, right = found(np.append(a, [2 * n + 3, 2 * n + 5]), np.append(b, [2 * n + 3, 2 * n + 4, 2 * n + 5]))
    assert left.tolist() == [0] * n + [1, 2] and right.tolist() == [0] * (n + 1) + [1, 2, 2]


def test_aligned_tokens_meet_in_the_text(spark):
    text = "Tokenizers disagree about unbelievable words."
    row = alignment.align(documents(spark, [text]), bpe.default_tokenizer(), alignment.default_pieces()).first()
    a_ids, b_ids, first, last, a_sizes, b_sizes = (np.frombuffer(row[c], "<i4") for c in alignment._SIDES)
    known = bpe.codec(bpe.default_tokenizer())
    assert known.decode(a_ids) == " " + text and len(first) == len(last) == len(a_ids) == a_sizes.sum() and b_sizes.sum() == len(b_ids)
    assert first[0] == 0 and last[-1] == len(b_ids) - 1 and (first <= last).all() and (np.diff(first) >= 0).all()


def test_no_documents_and_no_texts(spark):
    paths = bpe.default_tokenizer(), alignment.default_pieces()
    assert alignment.link_figures(documents(spark, []), *paths).count() == 0
    rows = alignment.link_figures(documents(spark, [None, ""]), *paths).collect()
    assert sorted(tuple(r) for r in rows) == [(k, 0, 0, 0, 0, 0, 0, "") for k in (0, 1)]
