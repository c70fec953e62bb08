"""Finds credentials in texts: long strings with digits, values that a credential word names and passwords in URLs are
candidates, and a random forest drops those that are something else, such as checksums, numbers and file names."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a candidate that nothing names is made of, and how long it is at least.
VALUE = r"[A-Za-z0-9+/=_.~\-]{16,}"
#: Words beside a candidate that speak for a credential, and those that speak for something else.
FOR = r"(?i)token|secret|pass(?:w|phrase|\b)|pwd|api.?key|access.?key|private|auth|credential|bearer"
AGAINST = r"(?i)sha|md5|hash|checksum|digest|commit|uuid|version|order|invoice|phone|card|call|file|path"

_WORD = rf"(?:{FOR.removeprefix('(?i)')})"
#: Between a credential word and its value: the rest of the name, = or :, a scheme and a quote. The value may stand in
#: the next line, unless that has a name and value of its own. Of a URL with a password, only the password is a value.
_LEAD = (rf"(?=[tspacb]){_WORD}(?:(?!{_WORD})[\w.\-])*+[\"'`\])]*+[ \t]*+(?:=[=>]?|:=?)(?:[ \t]*+(?=\S)|\s*+(?![\w.\-\"'`]*+[ \t]*+[:=]))"
         r"(?:(?:bearer|basic)[ \t]++)?+[\"'`]?+(?![\w+]++://[^\s:/@]*+:[^\s@]++@)")
#: A value in quotes goes on to the closing one; any other ends at white space or the next name and =, without
#: closing punctuation.
_NAMED = ("|".join(rf"(?<={q})(?:[^{q}\\\r\n]|\\.)++(?={q})" for q in "\"'`")
          + r"|[^\s\"'`]\S*?(?=[\"'`)\]}>.,;]{0,3}+(?:\s|$)|[;&,][\w.\-]++=)")
#: A password in a URL goes on to the last @ before a slash, or to the first one after it.
_IN_URL = r"(://[^\s:/@]*+:)([^\s/]+(?=@)|(?:(?!://)[^\s@])++(?=@))"
NAMED = rf"(?i)({_LEAD})({_NAMED})|{_IN_URL}"
#: Stand around named values while a text is taken apart.
_OPEN, _CLOSE = "\x01", "\x02"

#: What candidates adds to the columns of docs.
CANDIDATE = ["at", "around", "lead", "before", "after", "value"]
FEATURES = ["length", "digits", "capitals", "transitions", "variety", "dictionary", "slashes", "dots", "in_path", "in_address", "assigned", "quoted",
            "words_for", "words_against", "punctuation", "spaces", "in_url"]


def dictionary(docs: DataFrame, text: str = "text", size: int = 1000) -> list[str]:
    """The size words of four letters or more that occur most often, counted over all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"[a-z]{4,}"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return [r.word for r in top.collect()]


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs without their text, once for each candidate: value, around (the word that holds it), lead (what stands before
    it in that word), before and after (two words and one word beside that), and at (the number of that word). A column
    of docs with such a name is replaced.

    Candidates are runs of VALUE with a digit and, whatever their length and characters, values that follow a credential
    word and = or :, and passwords in URLs. Texts are split at white space, whole, so the cost is in proportion to their
    length; a named value in quotes counts as one word. Null and empty texts have no candidates; a candidate that stands
    in a text twice is given twice.
    """
    kept = [c for c in docs.columns if c not in {text, *CANDIDATE}]
    plain = lambda c: F.translate(c, _OPEN + _CLOSE, "")
    marked = F.regexp_replace(plain(F.col(text)), NAMED, f"$1$3{_OPEN}$2$4{_CLOSE}")
    pieces = F.regexp_extract_all(marked, F.lit(rf"^(?=\s)|(?:[^\s{_OPEN}]++|{_OPEN}[^{_CLOSE}]*+{_CLOSE})++"), F.lit(0))
    words = F.when(F.col(text).rlike(NAMED), pieces).otherwise(F.split(F.col(text), r"\s+"))
    places = F.filter(F.transform("words", lambda w, i: F.when((F.length(w) >= 16) | w.contains(_OPEN), i)), lambda i: i.isNotNull())
    beside = lambda i: F.struct(i.alias("at"), F.get("words", i).alias("_marked"),
                                plain(F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1))).alias("before"),
                                plain(F.coalesce(F.get("words", i + 1), F.lit(""))).alias("after"))
    found = lambda v, lead: F.struct(v.alias("value"), lead.alias("lead"))
    named = F.transform(F.regexp_extract_all("_marked", F.lit(f"{_OPEN}([^{_CLOSE}]*){_CLOSE}"), F.lit(1)),
                        lambda v: found(v, plain(F.split_part("_marked", F.concat(F.lit(_OPEN), v, F.lit(_CLOSE)), F.lit(1)))))
    others = F.regexp_extract_all(F.regexp_replace("_marked", f"{_OPEN}[^{_CLOSE}]*{_CLOSE}", " "), F.lit(VALUE), F.lit(0))
    runs = F.transform(F.filter(others, lambda v: v.rlike("[0-9]")), lambda v: found(v, F.split_part("around", v, F.lit(1))))
    return (docs.filter(F.col(text).rlike(r"\S{16}") | F.col(text).rlike(NAMED)).select(*kept, words.alias("words"))
            .select(*kept, "words", places.alias("places"))
            .select(*kept, F.explode(F.transform("places", beside)).alias("found")).select(*kept, "found.*")
            .withColumn("around", plain(F.col("_marked")))
            .withColumn("found", F.explode(F.concat(named, runs))).select("*", "found.*").select(*kept, *CANDIDATE))


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Candidates with what the forest looks at. words: see dictionary."""
    value, length = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    letters = F.regexp_extract_all(F.lower(value), F.lit("[a-z]{4,}"), F.lit(0))
    known = F.filter(letters, lambda w: w.isin(words)) if words else F.array().cast("array<string>")
    lead = F.concat_ws(" ", "before", "lead")
    near = lambda pattern: lead.rlike(pattern).cast("double")
    return found.withColumns({
        "length": length.cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "transitions": share("[0-9](?=[A-Za-z])|[a-z](?=[0-9A-Z])|[A-Z](?=[0-9a-z])"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / length,
        "dictionary": F.length(F.array_join(known, "")) / length,
        "slashes": share("/"), "dots": share(r"\."), "in_path": F.col("around").rlike(r"^\W*/|://|\w/\w+/").cast("double"),
        "in_address": F.col("around").contains("@").cast("double"), "assigned": F.rtrim(lead).rlike(r"[=:]\W*$").cast("double"),
        "quoted": lead.rlike("[\"'`]$").cast("double") + F.col("around").rlike("^[\"'`]").cast("double"), "words_for": near(FOR), "words_against": near(AGAINST),
        "punctuation": share(r"[^A-Za-z0-9\s]"), "spaces": share(r"\s"), "in_url": near(r"://[^\s:/@]*:$")})


def train(findings: DataFrame, words: list[str], trees: int = 40, depth: int = 8, seed: int = 1) -> PipelineModel:
    """Fits the forest to labelled findings: candidates (see there) with label 1 for credentials and 0 for others."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt")
    rows = with_features(findings, words).select(F.col("label").cast("double").alias("label"), *FEATURES)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def masked(value: Column) -> Column:
    """A value of which only the ends can be read."""
    return F.concat(F.left(value, F.lit(3)), F.lit("..."), F.right(value, F.lit(2)))


def scan(docs: DataFrame, model: PipelineModel, words: list[str], text: str = "text") -> DataFrame:
    """The candidates in docs with probability (of being a credential) and is_secret (at least one half). Columns of docs
    that have the name of an added one are replaced; all others stay, but for the text."""
    own = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}  # so that none clashes with a feature
    judged = model.transform(with_features(candidates(docs.withColumnsRenamed(own), own[text]), words))
    chance = vector_to_array("probability")[1]
    kept = [F.col(a).alias(c) for c, a in own.items() if c not in {text, *CANDIDATE, "probability", "is_secret"}]
    return judged.select(*kept, *CANDIDATE, chance.alias("probability"), (chance >= 0.5).alias("is_secret"))
