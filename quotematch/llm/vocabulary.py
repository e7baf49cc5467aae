"""Load the subword vocabularies of published tokenizers."""

import base64
import json
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

_SINGLE_BYTES = frozenset(bytes([byte]) for byte in range(256))


def _byte_level_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabulary files.

    Visible Latin-1 bytes are written as themselves, and the rest as code points from U+0100 on.
    """
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)
    }


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 encoded subword tokens, split into word-initial and continuation tokens."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def of_word_pieces(cls, tokens: Iterable[str], prefix: str = "##") -> "Vocabulary":
        """Build a vocabulary from WordPiece tokens, where `prefix` marks a continuation token."""
        tokens = set(tokens)
        continuation_tokens = {
            token for token in tokens if token.startswith(prefix) and token != prefix
        }
        return cls(
            frozenset(token.encode() for token in tokens - continuation_tokens),
            frozenset(
                token.removeprefix(prefix).encode() for token in continuation_tokens
            ),
        )

    @classmethod
    def of_byte_pieces(cls, tokens: Iterable[bytes]) -> "Vocabulary":
        """Build a vocabulary from byte-level tokens, where a leading space marks a word-initial token.

        Every single byte is added to both sets, so no word is out of vocabulary.
        """
        tokens = set(tokens)
        initial_tokens = {token for token in tokens if token.startswith(b" ")}
        return cls(
            _SINGLE_BYTES | {token[1:] for token in initial_tokens},
            _SINGLE_BYTES | tokens - initial_tokens,
        )

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Read a `.tiktoken` rank file, a WordPiece or byte-level `.json`, or a WordPiece `.txt`.

        Only the process that submits the job needs the file.
        """
        path = Path(path)
        if path.suffix == ".tiktoken":
            return cls.of_byte_pieces(
                map(base64.b64decode, path.read_bytes().split()[::2])
            )
        if path.suffix == ".txt":
            return cls.of_word_pieces(path.read_text(encoding="utf-8").split("\n"))
        if path.suffix == ".json":
            model = json.loads(path.read_bytes())["model"]
            tokens = model["vocab"]
            alphabet = _byte_level_alphabet()
            if model.get("type") == "WordPiece":
                return cls.of_word_pieces(tokens, model["continuing_subword_prefix"])
            is_plain_bpe = model.get("type", "BPE") == "BPE" and not model.get(
                "end_of_word_suffix"
            )
            if is_plain_bpe and set("".join(tokens)) <= alphabet.keys():
                return cls.of_byte_pieces(
                    bytes(map(alphabet.get, token)) for token in tokens
                )
        raise ValueError(f"{path} is neither a WordPiece nor a byte-level vocabulary.")
