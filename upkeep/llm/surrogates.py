"""Replace personal data by surrogates of the same kind and format.

E-mail addresses, phone, card, social-security and account numbers, IP addresses, secret keys and
names after a title are found by one pattern.  Each has an identity, the same however it is
written, and each identity gets one surrogate from a keyed hash, so mentions of one person stay mentions of one
person.  Names found after a title are looked up in the rest of their text too, whole and by family name alone,
and a family name alone stands for the person of that text who bears it.  Surrogates that meet another identity's surrogate or any original are drawn again until
all differ.  A surrogate takes the form of the mention it replaces: separators and country
codes stay, card numbers keep a valid check digit, names keep title, gender and script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.texts import free_name, stored

TITLES = {
    "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|г-жа",
    "m": "Mr|Herr|Monsieur|Señor|Sr|Господин|г-н",
    "n": "Dr|Prof",
}
#: Java patterns, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9](?:[A-Za-z0-9-]{0,62}\.)+[A-Za-z]{2,24}\b",
    "secret": r"(?<![A-Za-z0-9])(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?!\.?[0-9])",
    "card": r"(?<![0-9A-Za-z])[3-6][0-9]{3}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9A-Za-z])",
    "ssn": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})(?![0-9A-Za-z])",
    "name": r"(?<![\p{L}\p{N}])(?:" + "|".join(TITLES.values()) + r")\.? \p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?",
}
#: All patterns as one.  Most places in a text are ruled out by the letters around them, before any pattern is tried.
_STARTS = r"(?<![A-Za-z0-9])(?=[\p{Lu}0-9+(]|[a-f]*[0-9])"
_OTHERS = "|".join(pattern for name, pattern in PATTERNS.items() if name not in ("email", "ip"))
ANY = rf"{PATTERNS['email']}|{_STARTS}(?:{_OTHERS})|(?=[0-9]{{1,3}}\.){PATTERNS['ip']}"
#: Syllables that surrogate names are made of, and given names by gender, for Latin and Cyrillic script.
SYLLABLES = {"latin": "ba de fi go lu ma ne ri so tu va ke li mo na re".split(), "cyrillic": "ба де фи го лу ма не ри со ту ва ке ли мо на ре".split()}
GIVEN = {
    "latin": {"f": "Anna Clara Emma Julia Laura Maria Nora Sofia".split(), "m": "Adam Daniel David Jonas Lucas Martin Oscar Simon".split()},
    "cyrillic": {"f": "Анна Вера Дарья Елена Мария Нина Ольга Софья".split(), "m": "Антон Борис Виктор Иван Максим Олег Павел Роман".split()},
}
DIGITS = ("phone", "card", "ssn")


def kind_of(mention: Column) -> Column:
    """The kind of a mention; null for numbers that only look like a card's."""
    kind = F.lit("name")
    for name, pattern in reversed(list(PATTERNS.items())[:-1]):
        found = F.when(F.call_function("luhn_check", F.regexp_replace(mention, "[ -]", "")), name) if name == "card" else F.lit(name)
        kind = F.when(mention.rlike(f"^(?:{pattern})$"), found).otherwise(kind)
    return kind


def _title(mention: Column) -> Column:
    return F.regexp_extract(mention, r"^(?:" + "|".join(TITLES.values()) + r")\.? ", 0)


def _gender(mention: Column) -> Column:
    gender = F.lit("n")
    for g in ("f", "m"):
        gender = F.when(_title(mention).rlike(f"^(?:{TITLES[g]})\\b"), g).otherwise(gender)
    return gender


def _ending(mention: Column) -> Column:
    """What follows a name within its last word, such as a genitive."""
    return F.regexp_extract(mention, "(?:'s|['-]+)$", 0)


def _bare(mention: Column) -> Column:
    """A name without title and ending."""
    start = F.length(_title(mention))
    return F.substr(mention, start + 1, F.length(mention) - start - F.length(_ending(mention)))


def _family(name: Column) -> Column:
    return F.substring_index(name, " ", -1)


def _pattern(titled: Column) -> Column:
    """ANY, and the names among a text's titled mentions wherever they stand, whole names first.

    Names are listed under their first two letters, so that a word is compared with few of them.
    """
    names = F.transform(titled, _bare)
    names = F.array_distinct(F.concat(F.filter(names, lambda n: n.contains(" ")), F.transform(names, _family)))
    start = lambda name: F.left(name, F.lit(2))
    rest = lambda two: F.array_join(F.transform(F.filter(names, lambda n: start(n) == two), lambda n: F.substr(n, F.lit(3))), "|")
    listed = F.transform(F.array_distinct(F.transform(names, start)), lambda two: F.concat(two, F.lit("(?:"), rest(two), F.lit(")")))
    again = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?=\p{Lu})(?:"), F.array_join(listed, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(titled) > 0, again).otherwise(ANY)


def _bearers(titled: DataFrame) -> DataFrame:
    """For each row and family name, the whole names that a family name alone may stand for: the first of each gender and of all.

    `titled` has row, place and mention of the names found after a title.
    """
    whole = titled.select("row", "place", _gender(F.col("mention")).alias("g"), _bare(F.col("mention")).alias("whole")).where(F.col("whole").contains(" "))
    first = lambda g: F.min(F.when(F.col("g") == g, F.struct("place", "whole")))["whole"].alias(g)
    return whole.groupBy("row", _family(F.col("whole")).alias("identity")).agg(*map(first, "fmn"), F.min(F.struct("place", "whole"))["whole"].alias("any"))


def _person() -> Column:
    """The bearer meant by a family name alone: Mrs Stone is not Mr Bob Stone, but Dr Stone may be."""
    gender = F.col("gender")
    same = F.when(gender == "f", F.col("f")).when(gender == "m", F.col("m")).otherwise(F.col("n"))
    return F.coalesce(same, F.when(gender == "n", F.col("any")).otherwise(F.col("n")))


def identity_of(kind: Column, mention: Column) -> Column:
    """What all ways to write a mention share: digits without country code, lower case, a name without its title."""
    digits = F.regexp_replace(mention, "[^0-9]", "")
    return (
        F.when(kind == "phone", F.right(digits, F.lit(10)))
        .when(kind.isin("card", "ssn"), digits)
        .when(kind == "name", _bare(mention))
        .when(kind == "iban", F.replace(mention, F.lit(" "), F.lit("")))
        .otherwise(F.lower(mention))
    )


def _draw(key: str) -> Column:
    """A surrogate identity from the columns kind, identity, gender and attempt."""
    seed = F.concat_ws("|", F.lit(key), "kind", "identity", F.col("attempt").cast("string"))
    drawn = F.concat(F.sha2(seed, 256), F.sha2(F.concat(F.lit("2|"), seed), 256))
    byte = lambda i: F.conv(F.substring(F.col("drawn"), 2 * i + 1, 2), 16, 10).cast("int")
    digits = "translate(drawn, 'abcdef', '274958')"
    letters = "translate(drawn, '0123456789abcdef', 'bcdfghjklmnprstv')"
    # Letters and digits of an address map to letters and digits; its domain moves below a reserved one.
    like = f"array_join(transform(sequence(1, length({{0}})), i -> case when substr({{0}}, i, 1) rlike '[0-9]' then substr({digits}, i + {{1}}, 1) when substr({{0}}, i, 1) rlike '[a-z]' then substr({letters}, i + {{1}}, 1) when substr({{0}}, i, 1) rlike '[._+%-]' then substr({{0}}, i, 1) else 'x' end), '')"
    email = F.expr(
        f"concat({like.format('split_part(identity, \'@\', 1)', 0)}, substr({letters}, 100, 2 + attempt), '@', {like.format('left(split_part(split_part(identity, \'@\', 2), \'.\', 1), 40)', 64)}, '.example.', "
        "case when split_part(identity, '.', -1) in ('com', 'net', 'org') then split_part(identity, '.', -1) else 'com' end)"
    )
    body = f"concat(left(identity, 1), substr({digits}, 1, length(identity) - 2))"
    luhn = (
        f"aggregate(transform(sequence(1, length({body})), i -> case when i % 2 = 0 then int(substr(reverse({body}), i, 1))"
        f" else 2 * int(substr(reverse({body}), i, 1)) - case when int(substr(reverse({body}), i, 1)) > 4 then 9 else 0 end end), 0, (a, b) -> a + b)"
    )
    pick = lambda script, gender: F.element_at(F.array(*map(F.lit, GIVEN[script][gender])), byte(0) % 8 + 1)
    sound = lambda script, i: F.element_at(F.array(*map(F.lit, SYLLABLES[script])), byte(i) % 16 + 1)

    def name(script: str) -> Column:
        # Each further attempt has a longer name, so there are always enough.
        more = (F.when(F.col("attempt") > i - 7, sound(script, i)).otherwise("") for i in range(7, 13))
        family = F.initcap(F.concat(*(sound(script, i) for i in range(1, 7)), *more))
        female = (F.col("gender") == "f") | ((F.col("gender") == "n") & (byte(20) % 2 == 0))
        given = F.when(female, pick(script, "f")).otherwise(pick(script, "m"))
        return F.when(F.col("identity").contains(" "), F.concat_ws(" ", given, family)).otherwise(family)

    kind = F.col("kind")
    chosen = (
        F.when(kind == "email", email)
        .when(kind == "secret", F.expr("left(repeat(drawn, 1 + length(identity) div 128), length(identity))"))
        .when(kind == "iban", F.expr(f"concat(left(identity, 2), substr({digits}, 1, length(identity) - 2))"))
        # 240.0.0.0/4 is reserved and never routed.
        .when(kind == "ip", F.concat_ws(".", *((240 + byte(0) % 15).cast("string"), *(byte(i).cast("string") for i in (1, 2, 3)))))
        .when(kind == "card", F.expr(f"concat({body}, cast((10 - {luhn} % 10) % 10 as string))"))
        .when(kind == "phone", F.expr(f"right(concat(translate(substr(drawn, 1, 1), '01abcdef', '23456789'), substr({digits}, 2, 2), translate(substr(drawn, 4, 1), '01abcdef', '23456789'), substr({digits}, 5, 6)), length(identity))"))
        .when(kind == "ssn", F.expr(f"concat('9', substr({digits}, 2, 8))"))
        .when(F.col("identity").rlike(r"\p{IsCyrillic}"), name("cyrillic"))
        .otherwise(name("latin"))
    )
    return drawn, chosen


def assign(spark: SparkSession, identities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each row of kind, identity and gender, unlike all other surrogates and all identities.

    Names differ in their family names, which may stand alone.
    """
    drawn, chosen = _draw(key)
    sign = lambda c: F.when(F.col("kind") == "name", _family(F.col(c))).otherwise(F.col(c)).alias("sign")
    taken = identities.select("kind", sign("identity"), F.lit(None).cast("string").alias("surrogate"), F.lit(-1).alias("attempt"), F.lit(None).cast("string").alias("identity"), F.lit(None).cast("string").alias("gender"))
    settled = None
    open_ = identities.withColumn("attempt", F.lit(0))
    while True:
        made = open_.withColumn("drawn", drawn).withColumn("surrogate", chosen).select("kind", sign("surrogate"), "surrogate", "attempt", "identity", "gender")
        every = made.union(taken) if settled is None else made.union(taken).union(settled.withColumn("attempt", F.lit(-1)))
        # An original or an earlier surrogate keeps its value, then the smallest identity does.
        first = every.groupBy("kind", "sign").agg(F.min(F.struct("attempt", "identity")).alias("first"), F.count("*").alias("n"))
        alone = made.join(first, ["kind", "sign"]).withColumn("wins", (F.col("first.attempt") >= 0) & (F.col("first.identity") == F.col("identity")))
        alone = stored(spark, alone.select("kind", "sign", "surrogate", "attempt", "identity", "gender", "wins"), "surrogates")
        won = alone.where("wins").drop("wins")
        settled = won if settled is None else settled.union(won)
        open_ = alone.where("not wins").select("kind", "identity", "gender", (F.col("attempt") + 1).alias("attempt"))
        if open_.isEmpty():
            return settled.select("kind", "identity", "surrogate")


def _written() -> Column:
    """The surrogate in the form of the mention."""
    digits = (
        "array_join(transform(sequence(1, length(mention)), i -> case when substr(mention, i, 1) rlike '[0-9]'"
        " and length(regexp_replace(substr(mention, i), '[^0-9]', '')) <= length(surrogate)"
        " then substr(surrogate, length(surrogate) - length(regexp_replace(substr(mention, i), '[^0-9]', '')) + 1, 1) else substr(mention, i, 1) end), '')"
    )
    mention, kind = F.col("mention"), F.col("kind")
    spaced = F.trim(F.regexp_replace("surrogate", "(.{4})", "$1 "))
    return (
        F.when(kind.isin(*DIGITS), F.expr(digits))
        .when(kind == "name", F.concat(_title(mention), F.when(_bare(mention).contains(" "), F.col("surrogate")).otherwise(_family(F.col("surrogate"))), _ending(mention)))
        .when((kind == "iban") & mention.contains(" "), spaced)
        .when(kind.isin("email", "secret") & (mention == F.upper(mention)), F.upper("surrogate"))
        .otherwise(F.col("surrogate"))
    )


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """`docs` with every found mention in `text` replaced; all other columns and rows stay.

    `key` decides the surrogates: the same key gives the same ones for the same collection.
    `count` names a further column for the number of mentions.  Null texts stay null and empty
    ones empty.  Repeated rows change alike.
    """
    row, mentions, titled = (free_name(docs, name) for name in ("row", "mentions", "titled"))
    every = lambda pattern: F.coalesce(F.regexp_extract_all("text", pattern, 0), F.array().cast("array<string>"))
    marked = docs.withColumns({row: F.monotonically_increasing_id(), titled: F.array_distinct(every(F.lit(PATTERNS["name"])))})
    marked = stored(spark, marked.withColumn(mentions, every(_pattern(F.col(titled)))), "marked-texts")
    found = marked.where(F.size(mentions) > 0).select(F.col(row).alias("row"), F.posexplode(mentions).alias("place", "mention"))
    found = found.withColumn("kind", kind_of(F.col("mention")))
    found = found.withColumns({"identity": identity_of(F.col("kind"), F.col("mention")), "gender": _gender(F.col("mention"))})
    bearers = _bearers(marked.select(F.col(row).alias("row"), F.posexplode(titled).alias("place", "mention")))
    person = F.when((F.col("kind") == "name") & ~F.col("identity").contains(" "), _person())
    found = found.join(bearers, ["row", "identity"], "left").withColumn("identity", F.coalesce(person, "identity"))
    found = stored(spark, found.select("row", "place", "mention", "kind", "identity", "gender"), "mentions")
    surrogates = assign(spark, found.where("kind is not null").groupBy("kind", "identity").agg(F.min("gender").alias("gender")), key)
    written = found.join(surrogates, ["kind", "identity"], "left").select("row", F.struct("place", F.coalesce(_written(), "mention").alias("text"), "kind").alias("new"))
    new, replaced = free_name(marked, "new"), free_name(marked, "replaced")
    written = written.groupBy(F.col("row").alias(row)).agg(F.array_sort(F.collect_list("new")).alias(new), F.count("new.kind").alias(replaced))
    # Pieces between the mentions and their surrogates alternate.
    pieces = F.split("text", _pattern(F.col(titled)), -1)
    text = F.when(F.col(new).isNull(), F.col("text")).otherwise(F.array_join(F.zip_with(pieces, F.col(new)["text"], lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""))
    done = marked.join(written, row, "left").withColumn("text", text)
    return done.select(*docs.columns, *([F.coalesce(replaced, F.lit(0)).alias(count)] if count else []))
