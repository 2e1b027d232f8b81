"""Text templates used to detect licences."""

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

from tidecheck.llm.columns import TERM
from tidecheck.llm.license_texts import LICENSE_TEXTS


def _tokenize(text: str) -> list[str]:
    return re.findall(TERM, text.encode().lower().decode())


@dataclass(frozen=True)
class Template:
    """A licence label and a text to match, with the required key phrases in square brackets.

    Words outside brackets may be missing or displaced, which lowers the score. A ``base`` template
    is a single key phrase, and the scan counts every occurrence of it. A template does not match
    when followed by a word in ``not_before``, because the text then names a different licence.
    """

    label: str
    text: str
    base: bool = False
    not_before: tuple[str, ...] = ()

    def __post_init__(self):
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(
                f"a template of {self.label} needs key phrases, in brackets"
            )
        if self.base and self.key_phrases != [self.terms]:
            raise ValueError(f"a base template of {self.label} must be one key phrase")

    @property
    def terms(self) -> list[str]:
        """The template's terms, tokenized and lower-cased the same way as scanned documents."""
        return _tokenize(self.text)

    @property
    def key_phrases(self) -> list[list[str]]:
        """The terms of each key phrase."""
        return [
            _tokenize(phrase)
            for phrase in re.findall(r"\[(.*?)\]", self.text, re.DOTALL)
        ]

    @property
    def key_offsets(self) -> list[int]:
        """The offsets of the terms that belong to key phrases."""
        return [
            len(_tokenize(self.text[: match.start()])) + offset
            for match in re.finditer(r"\[(.*?)\]", self.text, re.DOTALL)
            for offset in range(len(_tokenize(match[1])))
        ]


def read_license_texts(folder: str) -> dict[str, str]:
    """Read licence texts from a local folder, keyed by lower-cased file name without ``.txt``.

    Files with identical text, such as ``GPL`` and ``GPL-3``, are deduplicated to the longest name.
    """
    paths = sorted(Path(folder).iterdir(), key=lambda path: (len(path.name), path))
    name_by_text = {
        path.read_text("utf-8", "replace"): path.name
        for path in paths
        if path.is_file()
    }
    return {
        name.lower().removesuffix(".txt"): text for text, name in name_by_text.items()
    }


def build_templates_from_texts(
    texts: Mapping[str, str], passage_words: int = 24, key_words: int = 6
) -> tuple[Template, ...]:
    """Split full licence texts, keyed by label, into passage templates that identify each licence.

    A passage's key phrase is its rarest n-gram of ``key_words`` words that is unique to the
    licence. The fallback is an n-gram unique to a licence family: text shared by ``gpl-2`` and
    ``gpl-3`` is labelled ``gpl``. Text shared by unrelated licences, such as a disclaimer, produces
    no template.
    """
    words_by_label = {label: _tokenize(text) for label, text in texts.items()}
    word_counts = Counter(word for words in words_by_label.values() for word in words)
    labels_by_ngram = defaultdict(list)
    for label, words in words_by_label.items():
        for start in range(max(len(words) - key_words, 0) + 1):
            labels_by_ngram[tuple(words[start : start + key_words])].append(
                label.split("-")
            )

    def build_template(passage: list[str]) -> Template | None:
        def score_ngram(start: int) -> tuple[list[str], int]:
            ngram = passage[start : start + key_words]
            return os.path.commonprefix(labels_by_ngram[tuple(ngram)]), -sum(
                map(word_counts.get, ngram)
            )

        start = max(range(max(len(passage) - key_words, 0) + 1), key=score_ngram)
        label_prefix = score_ngram(start)[0]
        stop = start + key_words
        text = " ".join(
            [*passage[:start], "[", *passage[start:stop], "]", *passage[stop:]]
        )
        return Template("-".join(label_prefix), text) if label_prefix else None

    passages = (
        words[: start + passage_words][-passage_words:]
        for words in words_by_label.values()
        for start in range(0, len(words), passage_words)
    )
    return tuple(dict.fromkeys(filter(None, map(build_template, passages))))


# GNU licence families, mapped to their full name and the versions in use.
_GNU_LICENSES = {
    "gpl": ("GNU General Public License", ("2", "3")),
    "lgpl": ("GNU Lesser General Public License", ("2.1", "3")),
    "agpl": ("GNU Affero General Public License", ("3",)),
}
# Creative Commons conditions (in addition to attribution) and licence versions.
_CC_CONDITIONS = {"nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Other common licences, mapped to their SPDX identifier followed by common aliases.
_NAMED_LICENSES = {
    "0bsd": ("0BSD", "BSD Zero Clause License"),
    "apache-2": ("Apache-2.0", "Apache License 2.0", "apache.org/licenses/LICENSE-2.0"),
    "artistic-2": ("Artistic-2.0", "Artistic License 2.0"),
    "bsd-2-clause": ("BSD-2-Clause", "2-Clause BSD License", "Simplified BSD License"),
    "bsd-3-clause": ("BSD-3-Clause", "3-Clause BSD License", "New BSD License"),
    "bsl-1": ("BSL-1.0", "Boost Software License"),
    "cc0": ("CC0-1.0", "creativecommons.org/publicdomain/zero"),
    "cddl-1": ("CDDL-1.0", "Common Development and Distribution License"),
    "epl-1": ("EPL-1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0"),
    "epl-2": ("EPL-2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0"),
    "eupl-1.2": ("EUPL-1.2", "European Union Public Licence v. 1.2"),
    "isc": ("ISC", "ISC License"),
    "mit": ("MIT", "MIT License", "MIT Licence", "opensource.org/licenses/MIT"),
    "mpl-2": (
        "MPL-2.0",
        "Mozilla Public License, version 2",
        "Mozilla Public License 2.0",
    ),
    "odbl-1": ("ODbL-1.0", "Open Database License"),
    "ofl-1.1": ("OFL-1.1", "SIL Open Font License"),
    "unlicense": ("Unlicense", "The Unlicense"),
    "zlib": ("Zlib", "zlib License"),
}


def _gnu_templates() -> Iterator[Template]:
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            label = f"{family}-{version}"
            identifier = f"{family}-{float(version)}"
            prefixes = [
                f"{name}, version ",
                f"{name} v",
                f"{name} ",
                f"{family}v",
                f"{family} v",
            ]
            for phrase in [identifier, *(prefix + version for prefix in prefixes)]:
                yield Template(label, f"[{phrase}]")
            yield Template(
                label,
                f"under the terms of the [{name}] as published by the Free Software Foundation; "
                f"either [version {version}] of the License",
            )


def _creative_commons_templates() -> Iterator[Template]:
    condition_terms = (
        "noderivs",
        *_CC_CONDITIONS,
        *map(str.lower, _CC_CONDITIONS.values()),
    )
    for conditions in ([], ["sa"], ["nd"], ["nc"], ["nc", "sa"], ["nc", "nd"]):
        code = "-".join(["by", *conditions])
        name = "-".join(
            ["Creative Commons Attribution", *map(_CC_CONDITIONS.get, conditions)]
        )
        # "CC BY" alone would match ordinary prose, so require a version number.
        short_names = (
            [f"CC {code}"]
            if conditions
            else [f"CC BY {version}" for version in _CC_VERSIONS]
        )
        legacy_name = name.replace("NoDerivatives", "NoDerivs")
        for phrase in dict.fromkeys(
            [*short_names, name, legacy_name, f"creativecommons.org/licenses/{code}"]
        ):
            yield Template(f"cc-{code}", f"[{phrase}]", not_before=condition_terms)


def _named_templates() -> Iterator[Template]:
    for label, (identifier, *aliases) in _NAMED_LICENSES.items():
        # A single-word identifier may be an ordinary word, so require the SPDX tag before it.
        spdx_phrase = (
            identifier
            if "-" in identifier
            else f"SPDX-License-Identifier: {identifier}"
        )
        yield from (
            Template(label, f"[{phrase}]") for phrase in (spdx_phrase, *aliases)
        )


TEMPLATES = (
    Template("mit", "[under the MIT license]", base=True),
    Template("apache-2", "[Apache License, Version 2]", base=True),
    Template("cc-by-nc", "[CC BY-NC]", base=True),
    Template("lgpl", "[GNU Lesser General Public License]"),
    Template("agpl", "[GNU Affero General Public License]"),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template("all-rights-reserved", "[All rights reserved]"),
    *_gnu_templates(),
    *_creative_commons_templates(),
    *_named_templates(),
    *build_templates_from_texts(LICENSE_TEXTS),
)
