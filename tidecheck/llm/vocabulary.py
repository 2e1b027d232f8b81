"""Load public byte-level BPE vocabularies from tiktoken rank files."""

import base64
import os

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# The vocabulary is broadcast, so its size is capped.
_MAX_VOCAB_SIZE = 1 << 20


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the mapping from token to rank (token id). The file only needs to exist on the driver.

    ``path`` defaults to the multilingual vocabulary in the ``TOKENIZER_DIR`` directory.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    with open(path, "rb") as rank_file:
        entries = (line.split() for line in rank_file if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    if max(len(ranks), max(ranks.values())) > _MAX_VOCAB_SIZE:
        raise ValueError(f"{path} has more than {_MAX_VOCAB_SIZE} tokens")
    return ranks
