"""One JSON document of any size, whose member ``results`` is an array of all bars, read by
many tasks.

The document is cut at the commas and brackets of its outer object and of ``results``.  So
every element is a piece, every other member is one too, and each is checked as JSON on its
own.  One element or other member must fit into a task's memory; the document need not.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.runtime import new_folder
from barcast.sources.envelopes import BOM, is_one_value
from barcast.sources.ranges import cut_pieces, joined_pieces, range_states, read_parts, with_position

ESCAPED = re.compile(rb"\\.", re.DOTALL)
STEP = np.zeros(256, np.int64)
STEP[[*b"{["]], STEP[[*b"}]"]] = 1, -1
IS_MARK = STEP != 0
IS_MARK[ord(",")] = True
BLANKS = b" \t\r\n"


def _marks(text: bytes, quoted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Brackets and commas outside strings: places, characters and the depth after each,
    counted from the start; and whether a string is open at the end."""
    # An escaped character never ends a string, so both start states see the same quotes.
    data = np.frombuffer(ESCAPED.sub(b"__", text) if b"\\" in text else text, np.uint8)
    quotes, places = np.flatnonzero(data == ord('"')), np.flatnonzero(IS_MARK[data])
    places = places[(np.searchsorted(quotes, places) + quoted) % 2 == 0]
    return places, data[places], np.cumsum(STEP[data[places]]), bool((len(quotes) + quoted) % 2)


def _opens_results(text: bytes, place: int) -> bool:
    """Whether the bracket at ``place`` opens the array of a member ``results``."""
    name = text[max(0, place - 4096) : place].rstrip(BLANKS)
    return text[place : place + 1] == b"[" and name.endswith(b":") and re.search(rb'(?<!\\)"results"$', name[:-1].rstrip(BLANKS)) is not None


class Document:
    """Marks of a JSON document.  A state is whether a string is open, and the open brackets,
    with ``R`` for that of a member ``results``."""

    separator = ","
    START = (False, "")

    def _end(self, text: bytes, quoted: bool) -> tuple[bool, int, str]:
        """Whether a string is open after the text, how many brackets it closes that were
        open before, and which it leaves open."""
        places, characters, depth, quoted = _marks(text, quoted)
        lowest, last = min(0, int(depth.min(initial=0))), int(depth[-1]) if len(depth) else 0
        opened = ""
        for level in range(lowest + 1, last + 1):
            place = int(places[np.flatnonzero((depth == level) & (STEP[characters] > 0))[-1]])
            opened += "R" if _opens_results(text, place) else chr(text[place])
        return quoted, -lowest, opened

    def summary(self, text, before):
        after = []
        for quoted, closed, opened in before or [(False, 0, ""), (True, 0, "")]:
            quoted, more, new = self._end(text, quoted)
            after.append((quoted, closed + max(0, more - len(opened)), opened[: max(0, len(opened) - more)] + new))
        return after

    def follow(self, state, summary):
        quoted, stack = state or self.START
        quoted, closed, opened = summary[quoted]
        if closed > len(stack):
            raise ValueError("the file is not one complete JSON object")
        return quoted, stack[: len(stack) - closed] + opened

    def kind(self, state):
        stack = (state or self.START)[1]
        return "element" if stack[1:2] == "R" else "member" if stack else "outside"

    def cut(self, text, state):
        quoted, stack = state or self.START
        places, characters, depth, _ = _marks(text, quoted)
        depth = depth + len(stack)
        # Of each mark, whether the bracket at depth 2 that it lies in or closes is that of results.
        opening = np.flatnonzero((depth == 2) & (STEP[characters] > 0))
        inside = np.array([stack[1:2] == "R", *(_opens_results(text, int(places[i])) for i in opening)])
        inside = inside[np.searchsorted(opening, np.arange(len(places)), "right")]
        step = STEP[characters]
        after = np.where((depth == 2) & inside, "element", np.where(depth > 0, "member", "outside"))
        outer = (depth == 0) | (depth == 1) & ((step >= 0) | inside & (step < 0) & (characters == ord("]")))
        chosen = outer | inside & (depth == 2) & (step >= 0)
        marks = zip(places[chosen].tolist(), map(chr, characters[chosen].tolist()), after[chosen].tolist())
        return list(marks), self.follow(state, self.summary(text, None))


def _is_sound(text: Column) -> Column:
    """Whether a piece is what a document may have between its marks."""
    kind, begin, end = F.col("kind"), F.col("begin"), F.col("end")
    blank = F.regexp_replace(text, r"^[ \t\r\n]+", "") == ""
    alone = (begin == "[") & (end == "]") | (begin == "{") & (end == "}")
    member = F.concat(F.lit("{"), text, F.lit("}"))
    return (
        F.when((kind == "element") | (kind == "member") & (begin != "]") & (end != "["), blank & alone | F.when(
            kind == "element", is_one_value(text)
        ).otherwise(is_one_value(member) & (F.size(F.json_object_keys(member)) == 1)))
        .when(kind == "member", blank | (end == "["))
        .when(end == "{", (begin == "") & (F.regexp_replace(text, f"^{BOM}?[ \\t\\r\\n]*", "") == ""))
        # A separator stands for the end of the file.
        .otherwise(blank & (begin != ",") | (end == "") & (text == ""))
    )


def scan_document(spark: SparkSession, path: str, element: T.StructType) -> DataFrame:
    """The elements of ``results`` in the JSON document at ``path``: ``pos``, their place
    from 0, and the fields of ``element``, matched by name.

    Raises ValueError if the file is not one complete JSON object.  A byte-order mark, white
    space, other members and the order of keys make no difference.
    """
    syntax, parts = Document(), read_parts(spark, path, ",")
    states, (quoted, stack) = range_states(parts, syntax)
    size, length = parts.agg(F.max("size"), F.sum(F.octet_length("value") + 1)).first()
    folder = new_folder(spark, "document")
    parsed = F.from_json("text", element).alias("bar")
    pieces = cut_pieces(parts, states, syntax)
    whole = (F.col("begin") != "") & (F.col("end") != "")
    pieces.select(
        "range", "place", "number", "kind", "begin", "end", F.when(~whole, F.col("text")).alias("text"),
        F.when(whole & (F.col("kind") == "element"), parsed).alias("bar"), (~whole | _is_sound(F.col("text"))).alias("sound"),
    ).write.parquet(folder)
    staged = spark.read.parquet(folder)
    joined = joined_pieces(staged).select("*", F.when(F.col("kind") == "element", parsed).alias("bar"), _is_sound(F.col("text")).alias("sound"))
    pieces = staged.where(whole).unionByName(joined)
    objects = F.count_if((F.col("kind") == "outside") & (F.col("end") == "{"))
    count, unsound = pieces.agg(objects, F.count_if(~F.coalesce("sound", F.lit(False)))).first()
    # All of the file is seen with one separator too many, and a byte-order mark is left out.
    complete = length - size in (1, 1 - len(BOM.encode()))
    if quoted or stack or not complete or count != 1 or unsound:
        raise ValueError("the file is not one complete JSON object")
    # Only an empty array has a blank element.
    found = with_position(pieces, "element").where("bar IS NOT NULL")
    return found.select("pos", *[F.col(f"bar.{name}").alias(name) for name in element.names])
