"""Hashing a text takes memory in proportion to it."""

from parcela.llm import hashing


def test_powers_follow_the_text(monkeypatch):
    monkeypatch.setattr(hashing, "_powers", {})
    hashing.word_hashes([b"two words"])
    assert all(len(up) <= 32 for up, _ in hashing._powers.values())
