"""Sampled pieces against the odds of every segmentation; the words are made up."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from skyledger.llm.piece_sampling import SPACE, PieceLattice


@pytest.fixture(scope="module")
def lattice():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceLattice(file.read())


def pieces_by_name(lattice) -> dict[str, int]:
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return {sp.id_to_piece(i): i for i in range(sp.get_piece_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}


def first_piece_odds(lattice, word: str) -> dict[int, float]:
    """The exact odds of the last piece of a word, from sums over all its segmentations."""
    pieces, shown = pieces_by_name(lattice), SPACE + word
    ways = [1.0] + [0.0] * len(shown)
    last: dict[int, float] = {}
    for end in range(1, len(shown) + 1):
        for begin in range(max(0, end - 20), end):
            if (piece := pieces.get(shown[begin:end])) is not None:
                # Weights times a thousand a character: the same factor for every way to a place.
                share = ways[begin] * lattice.weight[piece] * 1000.0 ** (end - begin)
                ways[end] += share
                if end == len(shown):
                    last[piece] = share
    return {piece: share / ways[-1] for piece, share in last.items()}


@pytest.mark.parametrize("word", ["station", "internationalisation" * 5])
def test_whole_words_are_sampled_by_their_odds(lattice, word):
    n = 20_000
    drawn = Counter(int(ids[-1]) for ids in lattice.sample([word] * n, np.arange(n, dtype=np.uint64) << np.uint64(20)))
    odds = first_piece_odds(lattice, word)
    assert set(drawn) <= set(odds)
    assert all(abs(drawn[p] / n - share) < 4 * (share * (1 - share) / n) ** 0.5 + 1e-3 for p, share in odds.items())


def test_pieces_do_not_depend_on_words_met_before(lattice):
    rng = np.random.default_rng(3)
    texts = [" ".join("".join(rng.choice(list("aeinorst漢"), rng.integers(1, 60))) for _ in range(30)) for _ in range(200)]
    seeds = np.arange(200, dtype=np.uint64) * np.uint64(99991)
    lattice.forget()
    together = lattice.sample(texts, seeds)
    for k in (0, 57, 199):
        lattice.forget()
        assert (lattice.sample(texts[k : k + 1], seeds[k : k + 1])[0] == together[k]).all()


def test_very_long_word(lattice):
    ids = lattice.sample(["ab" * 20_000, "x"], np.zeros(2, np.uint64))
    assert len(ids[0]) > 1000 and len(ids[1]) >= 1
