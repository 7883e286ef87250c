"""Format-preserving encryption: a keyed permutation of an arbitrary integer range (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence

FEISTEL_ROUNDS = 10


class FeistelCipher:
    """A Feistel network with keyed BLAKE2b as its round function. Set `inverse` to decrypt with the same key."""

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("The key must not be empty")
        self._key = hashlib.blake2b(key).digest()
        self._inverse = inverse

    def permute(self, value: int, size: int, domain: str) -> int:
        """Permute `value` within `range(size)`. `domain` acts as a tweak: each one selects its own permutation."""
        modulus = math.isqrt(size - 1) + 1
        while True:
            left, right = divmod(value, modulus)
            if self._inverse:
                for round_index in reversed(range(FEISTEL_ROUNDS)):
                    left, right = (
                        right - self._noise(domain, size, round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(FEISTEL_ROUNDS):
                    left, right = (
                        right,
                        (left + self._noise(domain, size, round_index, right))
                        % modulus,
                    )
            value = left * modulus + right
            # The network permutes range(modulus ** 2). Cycle walking until the value is below `size` keeps it bijective.
            if value < size:
                return value

    def permute_places(
        self, symbols: Sequence, alphabets: Sequence[Sequence], domain: str
    ) -> list:
        """Permute a sequence as one mixed-radix number, so each position stays within its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), domain)
        permuted = []
        for alphabet in reversed(alphabets):
            value, symbol_index = divmod(value, len(alphabet))
            permuted.append(alphabet[symbol_index])
        return permuted[::-1]

    def _noise(self, domain: str, size: int, round_index: int, half: int) -> int:
        message = f"{domain}:{size}:{round_index}:{half}".encode()
        return int.from_bytes(hashlib.blake2b(message, key=self._key).digest(), "big")
