"""Licence notices in texts, found by MinHash bands and verified word by word.

A text is read in overlapping windows whose size follows the templates': any
run of words as long as a template lies whole in some window.  A window and a
template meet when one of their bands is equal; the number of bands is set so
that a window holding the wanted share of a template is missed with less than
the stated probability.  What meets is then checked exactly: the share of the
template's shingles that the window contains.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
CONTAINED = 0.8
MISSED = 1e-3

_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
_GNU_WARRANTY = (
    "This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details."
)
_GPL, _LGPL, _AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"


def _statements(*names: str) -> tuple[str, ...]:
    """Customary sentences that put a work under a licence."""
    return tuple(f"{start} {name}" for name in names for start in ("Licensed under", "Released under", "Distributed under", "Available under"))


# Customary licence statements and the paragraphs of the full notices; any wording of a licence counts.
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "apache-2.0": _statements("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"),
    "apache-2.0-notice": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    **{
        f"{code}-{version}": (
            *_statements(f"{code.upper().replace('CC-', 'CC ')} {version}"),
            f"licensed under a Creative Commons {name} {version} {kind} License",
            f"licensed under the Creative Commons {name} {version} {kind} License",
        )
        for code, name in (
            ("cc-by", "Attribution"), ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-nc", "Attribution-NonCommercial"),
            ("cc-by-nd", "Attribution-NoDerivatives"), ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
            ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
        )
        for version, kind in (("3.0", "Unported"), ("4.0", "International"))
    },
    **{
        f"{code}-{version}": tuple(
            f"licensed under the {text}"
            for text in (f"GNU {name}, version {number}", f"GNU {name} v{number}", f"GNU {name} version {version}")
        )
        for code, name, number, version in (
            ("gpl", _GPL, 2, "2.0"), ("gpl", _GPL, 3, "3.0"), ("lgpl", _LGPL, "2.1", "2.1"), ("lgpl", _LGPL, 3, "3.0"),
            ("agpl", _AGPL, 3, "3.0"),
        )
    },
    **{
        f"{code}-notice": (_GNU.format(work, name, version), _GNU_WARRANTY.format(work, name))
        for code, work, name, version in (
            ("gpl", "program", _GPL, "3"), ("lgpl", "library", _LGPL, "2.1"), ("agpl", "program", _AGPL, "3"),
        )
    },
    "mpl-2.0": (
        *_statements("the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "mit": _statements("the MIT License"),
    "mit-notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction"
    ),
    "mit-conditions": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
        "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ),
    "bsd": _statements("the BSD License", "the 3-Clause BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"),
    "bsd-notice": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
}
# Words of which one must be there, else a text is another licence's, however much the rest agrees.
NAMED = {
    **{f"{code}-notice": (f"gnu {name}".lower(),) for code, name in (("gpl", _GPL), ("lgpl", _LGPL), ("agpl", _AGPL))},
    **{
        name: (f"license version {number}", f"license v{number}")
        for name, number in (("gpl-2.0", "2"), ("gpl-3.0", "3"), ("lgpl-2.1", "2 1"), ("lgpl-3.0", "3"), ("agpl-3.0", "3"))
    },
}

_PLAIN = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256))
_MULTIPLIERS = np.random.default_rng(0).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation."""
    return (text or "").encode("utf-8", "replace").lower().translate(_PLAIN).split()


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    n = len(codes) - SHINGLE + 1
    hashes = np.zeros(max(n, 0), np.uint64)
    for i in range(SHINGLE if n > 0 else 0):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    return hashes ^ (hashes >> np.uint64(29))


def bands_needed(contained: float = CONTAINED, missed: float = MISSED) -> int:
    """Single-row bands for windows of twice a template's shingles.

    A window holding the share c of m shingles among 2m has a Jaccard
    similarity of c / (3 - c) at least, which is the chance of one band.
    """
    return math.ceil(math.log(missed) / math.log(1 - contained / (3 - contained)))


class Templates:
    """Band values and shingles of templates, grouped by the windows they need."""

    def __init__(self, texts: dict[str, str | tuple[str, ...]], contained: float = CONTAINED) -> None:
        self.contained = contained
        self.named = {name: [w.encode() for w in words] for name, words in NAMED.items() if texts.get(name) == TEMPLATES[name]}
        self.multipliers = _MULTIPLIERS[: bands_needed(contained)]
        self.groups: dict[int, list[tuple[str, np.ndarray, set]]] = {}
        for name, text in sorted((n, t) for n, found in texts.items() for t in ([found] if isinstance(found, str) else found)):
            words = words_of(text)
            hashes = np.unique(shingle_hashes(words))
            if len(hashes):
                bands = (hashes[:, None] * self.multipliers).min(0)
                self.groups.setdefault(len(words) - SHINGLE + 1, []).append((name, bands, _shingles(words)))

    def find(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text and template found: the best window's share and place.

        The texts are laid out in one row, an empty word between them, so that
        no shingle reaches from one into the next.
        """
        words: list[bytes] = []
        begins = []
        for text in texts:
            begins.append(len(words))
            words += words_of(text)
            words.append(b"")
        hashes = shingle_hashes(words)
        best: dict[tuple[int, str], dict] = {}
        for step, found in self._meetings(hashes):
            for at, (name, _, wanted) in found:
                stop = min(at + 2 * step + SHINGLE - 1, len(words))
                doc = bisect_right(begins, at) - 1
                while doc < len(begins) and begins[doc] < stop:
                    end = begins[doc + 1] - 1 if doc + 1 < len(begins) else len(words) - 1
                    first = max(at, begins[doc])
                    part = words[first : min(end, stop)]
                    share = len(wanted & _shingles(part)) / len(wanted)
                    if share >= self.contained and name in self.named:
                        joined = b" ".join(part)
                        share *= any(w in joined for w in self.named[name])
                    if share >= self.contained and share > best.get((doc, name), {"share": 0})["share"]:
                        best[doc, name] = {
                            "license": name, "share": share, "first_word": first - begins[doc], "n_words": len(part)
                        }
                    doc += 1
        rows: list[list[dict]] = [[] for _ in texts]
        for (doc, _), hit in sorted(best.items()):
            rows[doc].append(hit)
        return rows

    def _meetings(self, hashes: np.ndarray) -> Iterator[tuple[int, list]]:
        """Windows and templates with an equal band, for each window size."""
        for step, templates in self.groups.items() if len(hashes) else ():
            starts = np.arange(0, len(hashes), step)
            met = [np.zeros(len(starts), bool) for _ in templates]
            for band, multiplier in enumerate(self.multipliers):
                least = hashes * multiplier
                least = np.minimum.reduceat(least, starts) if step > 1 else least
                least[:-1] = np.minimum(least[:-1], least[1:])
                for hit, (_, bands, _) in zip(met, templates):
                    hit |= least == bands[band]
            yield step, [(i * step, t) for hit, t in zip(met, templates) for i in np.flatnonzero(hit).tolist()]


def _shingles(words: list[bytes]) -> set:
    return set(zip(*(words[i:] for i in range(SHINGLE))))


def scan(docs: DataFrame, templates: dict[str, str | tuple[str, ...]] | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per document and template found, with ``row`` (the columns ``keep``, default all).

    ``share`` is the part of the template's five-word shingles in the best
    window, which starts at ``first_word`` (counted without punctuation).
    Null and empty texts and templates of fewer than five words give no rows;
    repeated documents are reported each for itself.
    """
    # A few dozen short texts.
    known = Templates(templates or TEMPLATES)

    @F.pandas_udf("array<struct<license: string, share: double, first_word: long, n_words: long>>")
    def found(texts: pd.Series) -> pd.Series:
        parts = (texts.iloc[i : i + 256].tolist() for i in range(0, len(texts), 256))
        return pd.Series([hits for part in parts for hits in known.find(part)], dtype="object")

    kept = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row")
    hits = docs.select(kept, found(F.col(f"`{text}`").cast("string")).alias("found"))
    return hits.select("row", F.inline("found"))
