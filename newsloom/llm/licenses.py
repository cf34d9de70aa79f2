"""License detection by ordered signature rules, in DataFrame functions only.

Texts are reduced to lower-case words. Texts that no rule can match
are done there. For the others, the rules whose keyword occurs are matched, each giving
intervals of words. Where intervals lie within another one, only the outer one
counts; of equal ones the rule with the higher priority does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Licenses by label: what a text must contain, any of it, and the ways to write the name as words.
NAMES = {
    "0bsd": ("bsd", "0bsd|zero clause bsd|bsd zero clause"),
    "afl-3": ("afl|academic", "afl 3( 0)?|academic free( licen[sc]e)?( v| version)? 3( 0)?"),
    "agpl-3": ("agpl|affero", "(gnu )?agpl( v| version)? ?3( 0)?|(gnu )?affero general public( licen[sc]e)?( v| version)? ?3( 0)?"),
    "apache-1": ("apache", "apache( software)?( licen[sc]e)?( v| version)? ?1( [01])?"),
    "apache-2": ("apache", "apache( software)?( licen[sc]e)?( v| version)? ?2( 0)?"),
    "apsl": ("apsl|apple", "apsl|apple public source"),
    "artistic-2": ("artistic", "(perl )?artistic( licen[sc]e)?( v| version)? ?2( 0)?"),
    "blueoak": ("blue", "blue ?oak( model)?( 1( 0)*)?"),
    "boost": ("bsl|boost", "bsl 1( 0)?|boost software( licen[sc]e)?( v| version)?( 1 0)?"),
    "bsd-2": ("clause|bsd", "(bsd 2|bsd two|2|two) clause( bsd)?|simplified bsd|freebsd"),
    "bsd-3": ("clause|bsd", "(bsd 3|bsd three|3|three) clause( bsd)?|(new|modified|revised) bsd"),
    "bsd-4": ("clause|bsd", "(bsd 4|bsd four|4|four) clause( bsd)?|original bsd"),
    "busl": ("busl|business", "busl( 1 1)?|business source"),
    "cc-by": ("cc by|commons", "cc by( [1-4] [05])?|creative commons attribution( [1-4] [05])?( international)?"),
    "cc-by-nc": ("cc by nc|commons", "cc by nc( [1-4] [05])?|creative commons attribution non ?commercial( [1-4] [05])?( international)?"),
    "cc-by-nc-nd": ("cc by nc nd|commons", "cc by nc nd( [1-4] [05])?|creative commons attribution non ?commercial no ?deriv(ative)?s( [1-4] [05])?"),
    "cc-by-nc-sa": ("cc by nc sa|commons", "cc by nc sa( [1-4] [05])?|creative commons attribution non ?commercial share ?alike( [1-4] [05])?"),
    "cc-by-nd": ("cc by nd|commons", "cc by nd( [1-4] [05])?|creative commons attribution no ?deriv(ative)?s( [1-4] [05])?"),
    "cc-by-sa": ("cc by sa|commons", "cc by sa( [1-4] [05])?|creative commons attribution share ?alike( [1-4] [05])?"),
    "cc0": ("cc0|zero", "cc0( 1 0)?|creative commons zero( 1 0)?"),
    "cddl": ("cddl|common development", "cddl( 1 [01])?|common development and distribution"),
    "cecill": ("cecill", "cecill( [abc])?( 2 [01])?"),
    "cpl": ("cpl|common public", "cpl( 1 0)?|common public"),
    "ecl-2": ("ecl|educational", "ecl 2( 0)?|educational community"),
    "epl-1": ("epl|eclipse", "epl 1( 0)?|eclipse public( licen[sc]e)?( v| version)? ?1( 0)?"),
    "epl-2": ("epl|eclipse", "epl 2( 0)?|eclipse public( licen[sc]e)?( v| version)? ?2( 0)?"),
    "eupl": ("eupl|european", "eupl( 1 [12])?|european union public"),
    "gfdl": ("gfdl|documentation", "gfdl( 1 [1-3])?|gnu free documentation"),
    "gpl-2": ("gpl|general public", "(gnu )?gpl( v| version)? ?2( 0)?|(gnu )?general public( licen[sc]e)?( v| version)? ?2( 0)?"),
    "gpl-3": ("gpl|general public", "(gnu )?gpl( v| version)? ?3( 0)?|(gnu )?general public( licen[sc]e)?( v| version)? ?3( 0)?"),
    "isc": ("isc|internet systems", "isc|internet systems consortium"),
    "lgpl-2": ("lgpl|general public", "(gnu )?lgpl( v| version)? ?2( [01])?|(gnu )?(lesser|library) general public( licen[sc]e)?( v| version)? ?2( [01])?"),
    "lgpl-3": ("lgpl|general public", "(gnu )?lgpl( v| version)? ?3( 0)?|(gnu )?lesser general public( licen[sc]e)?( v| version)? ?3( 0)?"),
    "lppl": ("lppl|latex", "lppl( 1 3c?)?|latex project public"),
    "mit": ("mit|expat|x11", "mit|expat|x11"),
    "mit-0": ("mit", "mit 0|mit no attribution"),
    "mpl-1": ("mpl|mozilla", "mpl( v| version)? ?1( [01])?|mozilla public( licen[sc]e)?( v| version)? ?1( [01])?"),
    "mpl-2": ("mpl|mozilla", "mpl( v| version)? ?2( 0)?|mozilla public( licen[sc]e)?( v| version)? ?2( 0)?"),
    "ms-pl": ("ms pl|microsoft", "ms pl|microsoft public"),
    "mulan": ("mulan", "mulan ?psl(( v)? ?2)?|mulan permissive software"),
    "ncsa": ("ncsa", "ncsa|university of illinois ncsa( open source)?"),
    "odbl": ("odbl|database", "odbl( 1 0)?|open (data commons open )?database"),
    "ofl": ("ofl|open font", "ofl( 1 1)?|(sil )?open font"),
    "openssl": ("openssl", "openssl"),
    "osl-3": ("osl|open software", "osl 3( 0)?|open software( licen[sc]e)?( v| version)? ?3( 0)?"),
    "php": ("php", "php( 3 0?1)?"),
    "postgresql": ("postgresql", "postgresql"),
    "psf": ("psf|python", "psf( 2 0)?|python software foundation"),
    "unlicense": ("unlicen", "unlicen[sc]e"),
    "vim": ("vim", "vim"),
    "wtfpl": ("wtfpl|what the", "wtfpl|do what the fuck you want to public"),
    "zlib": ("zlib", "zlib( libpng)?"),
    "zpl": ("zpl|zope", "zpl( 2 [01])?|zope public"),
}

# Names that may leave the version open: what a text must contain, the name, and the versions that have labels of their own.
FAMILIES = {
    "afl": ("afl|academic", "(afl|academic free)", "3"),
    "agpl": ("agpl|affero", "(gnu )?(agpl|affero( general)? public)", "3"),
    "apache": ("apache", "apache( software)?", "12"),
    # Not the liberties that artists take.
    "artistic": ("artistic", "(perl |(?<=the ))artistic", "2"),
    "bsd": ("bsd", "bsd( style)?", "234"),
    "cc": ("commons", "creative commons", ""),
    "epl": ("epl|eclipse", "(epl|eclipse public)", "12"),
    "gpl": ("gpl|general public", "(gnu )?(gpl|general public)", "23"),
    "lgpl": ("lgpl|general public", "(gnu )?(lgpl|(lesser|library) general public)", "23"),
    "mpl": ("mpl|mozilla", "(mpl|mozilla public)", "12"),
    "osl": ("osl|open software", "(osl|open software(?= licen[sc]e))", "3"),
}
# What stands between a license's title and its version; file headers name the publisher first.
TO_VERSION = "( as published by the free software foundation( either)?)?( v| version)? ?"
# Sentences of license texts: label, how they begin, and how they go on. The longest match counts.
GRANT = "permission is hereby granted free of charge"
FEE = "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"
COPY = " to any person obtaining a copy of"
SENTENCES = (
    ("mit", GRANT, ""),
    ("boost", GRANT, " to any person or organization obtaining a copy"),
    ("ofl", GRANT, f"{COPY} the font software"),
    ("ncsa", GRANT, f"{COPY} this software and associated documentation files the software to deal with the software"),
    ("isc", FEE, " provided that"),
    ("0bsd", FEE, "(?! provided)"),
    ("bsd", "redistribution and use in source and binary forms", ""),
    ("bsd-3", "neither the name", "s? of( [^ ]+){1,20} contributors may be used to endorse or promote products"),
    ("bsd-4", "all advertising materials mentioning features or use of this software", ""),
    ("unlicense", "this is free and unencumbered software", "( released into the public domain)?"),
    ("wtfpl", "do what the fuck you want to", "( public licen[sc]e)?"),
    ("zlib", "provided as is without any express or implied warranty", " in no event will the authors be held liable"),
)

# Ways to place a work under a license, with their priorities, the surest first, and what each of their matches contains.
FORMS = (
    ("spdx licen[sc]e identifier ({})", 9, "licen"),
    ("licen[sc]ed under( the| an?)?( terms of)?( the| an?)? ({})( licen[sc]e)?", 8, "licen"),
    ("(released|distributed|published|available|provided) under( the| an?)?( terms of)?( the| an?)? ({})( licen[sc]e)?", 7,
     "(?:released|distributed|published|available|provided) under"),
    ("under( the| an?)?( terms of)?( the| an?)? ({}) licen[sc]e", 6, "licen"),
    ("licen[sc]e ({})", 5, "licen"),
    ("({}) licen[sc]e", 4, "licen"),
)
# Statements that name no license of the list.
OTHERS = (
    ("all-rights-reserved", "all rights reserved", "reserved", 3, "rights reserved"),
    ("public-domain", "(in|into|to) the public domain", "domain", 3, "public domain"),
    ("cc-by", "cc by( [1-4] [05])?", "cc", 2, "cc by"),
    ("cc-by-nc", "cc by nc( [1-4] [05])?", "cc", 2, "cc by"),
    ("cc-by-sa", "cc by sa( [1-4] [05])?", "cc", 2, "cc by"),
    ("cc0", "cc0( 1 0)?", "cc0", 2, "cc0"),
)


@dataclass(frozen=True)
class Rule:
    """``keywords``: every match contains one of them; ``gate``: every match contains this, which most texts don't."""

    label: str
    pattern: str
    keywords: str
    priority: int
    gate: str


#: Phrases that always count, whatever other rules find around them.
PHRASES = (
    Rule("mit", "under the mit license", "mit", 9, "licen"),
    Rule("apache-2", "apache license version 2", "apache", 9, "licen"),
    Rule("cc-by-nc", "cc by nc", "cc", 9, "cc by"),
)


def rules() -> list[Rule]:
    """Every license in every form, by title and by its text, and the other statements."""
    names, titles = [(label, *name) for label, name in NAMES.items()], []
    for label, (keys, name, versions) in FAMILIES.items():
        other = f"(?!( licen[sc]e)?{TO_VERSION}[{versions}](?= ))" if versions else ""
        names.append((label, keys, name + other))
        titles += [
            Rule(f"{label}-{v}", f"{name} licen[sc]e{TO_VERSION}{v}( [01]| clause)?", keys, 6, "licen") for v in versions
        ]
    named = [Rule(label, form.format(name), keys, n, gate) for label, keys, name in names for form, n, gate in FORMS]
    sentences = []
    for label, start, rest in SENTENCES:
        # The words before any choice are in every match.
        fixed = start.partition("(")[0]
        sentences.append(Rule(label, start + rest, fixed, 8, fixed))
    return named + titles + sentences + [Rule(*other) for other in OTHERS]


def _gate(rules: list[Rule]) -> str:
    """Matches every text that one of the rules can match."""
    return "(?i)" + "|".join(dict.fromkeys(r.gate for r in rules))


def _rule_table(rules: list[Rule] | tuple[Rule, ...]) -> Column:
    # Whole words only; the spaces around a match stay free for the next one.
    return F.array(*[
        F.struct(
            F.lit(r.label).alias("label"), F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"),
            F.array(*map(F.lit, r.keywords.split("|"))).alias("keywords"), F.lit(r.priority).alias("priority"),
        ) for r in rules
    ])


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _intervals(words: Column, rule: Column) -> Column:
    """Where a rule matches: first word, minus last word, minus priority, label; so outer and surer ones sort first."""
    # The words have no control characters, so these can mark where matches begin and end.
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit("\x01$0\x02")), " ")
    # A space stands before the first word, so the words' numbers begin at 1.
    firsts = F.array_compact(F.transform(marked, lambda w, i: F.when(F.startswith(w, F.lit("\x01")), i - 1)))
    lasts = F.array_compact(F.transform(marked, lambda w, i: F.when(F.endswith(w, F.lit("\x02")), i - 1)))
    return F.transform(F.arrays_zip(firsts.alias("a"), lasts.alias("b")), lambda x: F.struct(
        x["a"].alias("first"), (-x["b"]).alias("minus_last"), (-rule["priority"]).alias("minus_priority"),
        rule["label"].alias("label"),
    ))


def _all_intervals(words: Column, rules: list[Rule] | tuple[Rule, ...]) -> Column:
    # Many rules share a keyword, so a text is searched for each keyword once.
    keywords = sorted({k for r in rules for k in r.keywords.split("|")})
    present = F.array(F.filter(F.array(*map(F.lit, keywords)), lambda k: F.contains(words, k)))
    possible = F.flatten(F.transform(
        present, lambda found: F.filter(_rule_table(rules), lambda r: F.arrays_overlap(found, r["keywords"]))
    ))
    return F.flatten(F.transform(possible, lambda r: _intervals(words, r)))


def _outermost(intervals: Column) -> Column:
    """The labels and the highest priority of intervals that don't lie within another one."""
    start = F.struct(F.lit(-1).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0).alias("surest"))

    def step(state: Column, x: Column) -> Column:
        # In sorted order, an interval lies within an earlier one if it ends no later than the furthest so far.
        outer = -x["minus_last"] > state["end"]
        return F.struct(
            F.greatest(state["end"], -x["minus_last"]).alias("end"),
            F.when(outer, F.array_union(state["labels"], F.array(x["label"]))).otherwise(state["labels"]).alias("labels"),
            F.when(outer, F.greatest(state["surest"], -x["minus_priority"])).otherwise(state["surest"]).alias("surest"),
        )

    return F.aggregate(F.array_sort(intervals), start, step)


def detect(docs: DataFrame) -> DataFrame:
    """Find license statements in the whole ``text`` of each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base``, ``first_word`` and
    ``last_word`` (number, smallest and largest start of the phrases that
    always count, in words from 0), ``base_labels`` and ``labels`` (theirs, and
    those of all rules; distinct, sorted, joined by commas) and ``score`` (the
    surest statement's priority out of 9). Null and empty texts have no words and no labels;
    other columns are ignored, repeated rows scanned each.
    """
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), NOT_WORDS, " "))
    rows = docs.select("doc_id", plain.alias("plain"))
    gate = F.col("plain").rlike(_gate([*PHRASES, *rules()]))
    words = F.when(gate, F.concat(F.lit(" "), F.translate("plain", UPPER, UPPER.lower()), F.lit(" ")))
    counted = rows.select(
        "doc_id", F.when(F.col("plain") == "", 0).otherwise(_spaces(F.col("plain")) + 1).cast("long").alias("n_words"),
        words.alias("words"),
    )
    matched = counted.select(
        "doc_id", "n_words",
        F.when(F.col("words").isNotNull(), _all_intervals(F.col("words"), PHRASES)).alias("base"),
        F.when(F.col("words").isNotNull(), _outermost(_all_intervals(F.col("words"), rules()))).alias("kept"),
    )
    none = F.array().cast("array<string>")
    base_labels = F.coalesce(F.array_distinct(F.col("base.label")), none)
    labels = F.array_union(base_labels, F.coalesce(F.col("kept.labels"), none))
    surest = F.greatest(-F.array_min("base.minus_priority"), F.col("kept.surest"), F.lit(0))
    return matched.select(
        "doc_id", "n_words", F.coalesce(F.array_size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("base.first").cast("long").alias("first_word"),
        F.array_max("base.first").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"), (surest / 9).alias("score"),
    )
