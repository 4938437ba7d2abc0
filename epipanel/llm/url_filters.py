"""URL filters: rules for hosts and paths, and a naive Bayes verdict on segmented names for all other URLs.

Names such as ``cheappillsonline`` are split into words by unigram Viterbi: of all
ways to cut a name, the one whose words are likeliest, by how often page texts use
them. Multinomial naive Bayes then compares the words of host and path with labelled
example names. Distinct names are split once, however many URLs hold them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.llm.tables import written

#: Verdict of each rule, by host and path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Words that names of unwanted and of ordinary sites are made of, a line for each kind of site.
EXAMPLES = {
    "block": (
        "casino poker roulette blackjack slots slot jackpot bet bets betting bookie bookmaker gamble gambling wager odds bingo lottery lotto win",
        "porn porno xxx sex sexy adult erotic erotica nude nudes naked cams webcam hentai fetish escort escorts milf hookup",
        "dating singles hot flirt affair hookups brides nearyou",
        "viagra cialis pills pill pharmacy pharma meds steroids painkillers tramadol xanax prescription cheap",
        "payday loan loans cash advance instant debt credit fast easy money rich quick income",
        "replica replicas fake counterfeit knockoff rolex handbags outlet luxury watches",
        "crack cracks cracked keygen warez torrent torrents serial nulled pirate hack hacks cheats",
        "spam spammer link links backlinks seo farm traffic clicks click bait followers likes boost",
        "ad ads adserver adserve track tracker trackers tracking pixel popup popunder affiliate banner",
        "malware phishing virus trojan botnet exploit",
        "prize prizes winner giveaway claim free gift reward voucher iphone",
        "miracle weight loss detox slimming keto fat burner",
        "doubler invest profit profits forex binary options pump signals coin",
    ),
    "allow": (
        "news daily times post herald tribune gazette journal report press media today weekly",
        "science research university college institute academy school education learn learning course courses student teacher",
        "government city county council public service services library parliament police court law",
        "health hospital clinic doctor medical care dental nurse",
        "history museum archive heritage art arts gallery photo photos photography design",
        "recipe recipes cooking kitchen food bakery restaurant coffee wine garden gardening farm plants",
        "travel hotel hotels flights flight cheap tour tours guide map maps trail park",
        "music band radio film films movie movies theatre concert festival book books author poetry",
        "code coding camp software developer programming open source free docs project data tech technology computer",
        "weather forecast climate energy water nature wildlife animal animals dog cat bird",
        "sport sports football soccer tennis running cycling club league team",
        "bank insurance market business company jobs career shop store furniture",
        "family kids parents baby home house church community forum blog wiki help",
    ),
}
#: Example words count as this share of all words of the texts, and as so many in small tables.
_KNOWN_SHARE, _KNOWN_LEAST = 1e-4, 20
_NAMES = "[a-z]+"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) that fits a host or one of its subdomains and the start of a path, or null.

    Meant for up to some hundred rules: they are tried one by one.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def best_split(name: str, words: Mapping[tuple[int, int], int], total: int) -> list[str]:
    """The likeliest words of ``name``; ``words`` gives the count of the word at (start, length).

    Unknown words are possible, but ten times less likely with each letter.
    """
    ending: dict[int, list[tuple[int, int]]] = {}
    for (start, length), count in words.items():
        ending.setdefault(start + length, []).append((start, count))
    best, unknown = [(0.0, 0)], (0.0, 0)  # unknown: the best start of an unknown word, wherever it ends
    for end in range(1, len(name) + 1):
        found = [(best[start][0] + log(count / total), start) for start, count in ending.get(end, ())]
        best.append(max([(unknown[0] + (1 - end) * log(10) - log(total), unknown[1]), *found]))
        unknown = max(unknown, (best[end][0] + end * log(10), end))
    cuts, at = [], len(name)
    while at:
        cuts.append(name[best[at][1] : at])
        at = best[at][1]
    return cuts[::-1]


def _split(total: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [
                best_split(r["name"], {(w["start"], len(w["word"])): w["count"] for w in r["found"]}, total)
                for r in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(split, pa.list_(pa.string()))], names=["name", "words"])

    return run


def segment_names(names: DataFrame, texts: DataFrame, known: Sequence[str]) -> DataFrame:
    """(name, words) for each distinct ``name``, by the words of the column ``text`` of ``texts`` and some known ones.

    Only pieces of names that occur as words are looked at, found by a join of both.
    """
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_NAMES), F.lit(0))).alias("word"))
    counts = words.filter("length(word) > 1 or word in ('a', 'i')").groupBy("word").count()
    counts = written(counts, "word-counts")
    amount = max(_KNOWN_LEAST, round(_KNOWN_SHARE * (counts.agg(F.sum("count")).first()[0] or 0)))
    known_words = names.sparkSession.createDataFrame([(w, amount) for w in sorted(set(known))], "word string, count long")
    counts = counts.unionByName(known_words).groupBy("word").agg(F.sum("count").alias("count"))
    # One number per length that words have.
    total, lengths = counts.agg(F.sum("count"), F.sort_array(F.collect_set(F.length("word")))).first()
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    fitting = F.filter(F.lit(lengths), lambda n: n <= F.length("name") - F.col("start") + 1)
    pieces = starts.select("name", "start", F.explode(fitting).alias("length"))
    pieces = pieces.select("name", (F.col("start") - 1).alias("start"), F.substring("name", F.col("start"), F.col("length")).alias("word"))
    found = pieces.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("start", "word", "count")).alias("found"))
    every = names.join(found, "name", "left").withColumn("found", F.coalesce("found", F.array().cast("array<struct<start:int,word:string,count:bigint>>")))
    return every.mapInArrow(_split(total), "name string, words array<string>")


def word_weights(examples: Mapping[str, Sequence[str]], smoothing: float = 0.2) -> tuple[dict[str, float], float]:
    """For each example word, the log of how much likelier it makes ``block``; and the same for an unknown word."""
    counts = {label: Counter(" ".join(names).split()) for label, names in examples.items()}
    size = len(set(counts["block"]) | set(counts["allow"])) + 1
    share = {label: lambda w, c=c: (c[w] + smoothing) / (c.total() + smoothing * size) for label, c in counts.items()}
    weigh = lambda w: log(share["block"](w) / share["allow"](w))
    return {w: weigh(w) for w in sorted(set(counts["block"]) | set(counts["allow"]))}, weigh("")


def url_verdicts(
    pages: DataFrame, texts: DataFrame, rules: Mapping[str, str] = RULES, examples: Mapping[str, Sequence[str]] = EXAMPLES,
    prior: float = -1.0,
) -> DataFrame:
    """Judge the ``url`` of each row: adds ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    The longest fitting rule decides; without one, ``block`` needs a positive score: ``prior``,
    the log odds of a URL without words, plus the weights of all words of host and
    path. A null URL, or one without ``://``, has an empty host and path. ``texts`` has a
    column ``text`` that word frequencies are counted in. Columns of the added names are replaced,
    all others kept; repeated rows are judged alike.
    """
    host, path = split_url(F.col("url"))
    added = ("host", "path", "score", "rule", "verdict")
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in added])
    rows = pages.select(row.alias("row"), host.alias("host"), path.alias("path"))
    # Numbers don't count as words, so URLs that differ in them only are scored once.
    rows = rows.withColumn("names", F.regexp_extract_all(F.lower(F.concat_ws("/", "host", "path")), F.lit(_NAMES), F.lit(0)))
    distinct = rows.select("names").distinct()
    names = distinct.select(F.explode("names").alias("name")).distinct()
    weights, unknown = word_weights(examples)
    words = segment_names(names, texts, list(weights))
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    weight = F.aggregate("words", F.lit(0.0), lambda total, w: total + F.coalesce(F.element_at(table, w), F.lit(unknown)))
    scored = distinct.select("names", F.explode("names").alias("name")).join(words.select("name", weight.alias("weight")), "name")
    scored = scored.groupBy("names").agg(F.sum("weight").alias("weight"))
    result = rows.join(scored, "names", "left").withColumns({
        "score": F.coalesce("weight", F.lit(0.0)) + prior, "rule": matching_rule(F.col("host"), F.col("path"), list(rules)),
    })
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    verdict = F.coalesce(by_rule, F.when(F.col("score") > 0, "block").otherwise("allow"))
    return result.withColumn("verdict", verdict).select("row.*", *added)
