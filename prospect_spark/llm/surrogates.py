"""Personal data and secrets replaced by surrogates of the same kind, in DataFrame functions only.

Mail and IP addresses, phone and card numbers, access tokens, and names after a
title are found by pattern.  Each gets one surrogate for the whole corpus from
a keyed hash, so mentions of one entity stay linked in any spelling, and
different entities stay different: surrogates that clash with each other or
with a real entity are drawn again.  The layout of a number, the letter case,
the title, the script and with it the gender are kept.

Given names and surnames have surrogates of their own.  A surname that follows
a title anywhere in a document is replaced wherever else it stands there with a
capital, along with the given name before it, so "Mrs Ann Lee", "Ms Lee", "Ann
Lee" and "Lee" stay one person.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospect_spark.session import cut_lineage

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_MALE = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Sir", "Господин")
_FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
_TITLE = "|".join((*_MALE, *_FEMALE))
#: Each alternative starts only where a word starts and never gives characters back, so a search stays linear.
PATTERN = "|".join((
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
    r"(?<!\w)(?=[0-9]{0,99}[A-Fa-f])(?=[A-Fa-f]{0,99}[0-9])[0-9A-Fa-f]{32,}+(?!\w)",
    r"(?<!\w)\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\w)",
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)",
    r"(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)",
    r"(?<![\w.+-])\d{3}[ .-]\d{3}[ .-]\d{4}(?!\w)",
    rf"(?<!\p{{L}})(?:{_TITLE})\.?[ ]\p{{Lu}}\p{{L}}++(?:[ ]\p{{Lu}}\p{{L}}++)?",
))
#: A capitalised word, which may be a name without a title.
_CAPITALISED = r"(?<!\p{L})\p{Lu}\p{L}++"
#: What nearly every document without a match lacks.
_HINT = rf"[0-9@]|{_TITLE}"

#: Given names by script and gender, and syllables from which surnames are built.
GIVEN_NAMES = {
    ("latin", "m"): ("Adrian", "Bruno", "Conrad", "David", "Emil", "Felix", "Gregor", "Hugo", "Ivo", "Jonas", "Karl", "Leon", "Martin", "Nico", "Oscar", "Paul"),
    ("latin", "f"): ("Alma", "Berta", "Clara", "Diana", "Elena", "Frida", "Greta", "Helena", "Ida", "Julia", "Karin", "Laura", "Maria", "Nora", "Olga", "Paula"),
    ("cyrillic", "m"): ("Антон", "Борис", "Вадим", "Глеб", "Денис", "Егор", "Захар", "Игорь", "Кирилл", "Лев", "Марк", "Никита", "Олег", "Павел", "Роман", "Семён"),
    ("cyrillic", "f"): ("Анна", "Белла", "Вера", "Галина", "Дарья", "Ева", "Жанна", "Зоя", "Инна", "Кира", "Лидия", "Мария", "Нина", "Ольга", "Полина", "Раиса"),
}
SYLLABLES = {
    "latin": ("ba", "del", "fo", "gar", "hen", "jo", "kel", "lin", "mar", "nov", "pe", "ros", "sta", "tor", "vel", "win"),
    "cyrillic": ("ба", "вер", "гор", "дел", "жи", "зо", "кар", "лен", "мар", "нов", "пе", "рос", "ста", "тол", "ши", "юр"),
}


def _kind(mention: Column) -> Column:
    return (F.when(mention.contains("@"), "mail").when(mention.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
            .when(mention.rlike("^[0-9A-Fa-f]{32,}$") & mention.rlike("[A-Fa-f]"), "token")
            .when(mention.rlike("^[0-9+( .)-]+$"), "number").otherwise("name"))


def _entities(mention: Column) -> Column:
    """(role, word, entity) of what a mention names: a given name with its gender and a surname, or one entity in the form all spellings share."""
    kind, gender = _kind(mention), F.when(mention.rlike(f"^(?:{'|'.join(_FEMALE)})\\b"), "f ").otherwise("m ")
    words = F.split(F.regexp_replace(mention, rf"^(?:{_TITLE})\.? ", ""), " ")
    one = lambda role, word, entity: F.struct(role.alias("kind"), word.alias("word"), entity.alias("entity"))
    surname = one(F.lit("surname"), F.get(words, F.size(words) - 1), F.lower(F.get(words, F.size(words) - 1)))
    given = one(F.lit("given"), F.get(words, F.lit(0)), F.concat(gender, F.lower(F.get(words, F.lit(0)))))
    plain = F.when(kind == "number", F.regexp_replace(mention, "[^0-9]", "")).otherwise(F.lower(mention))
    return F.when(kind != "name", F.array(one(kind, mention, plain))).when(F.size(words) > 1, F.array(given, surname)).otherwise(F.array(surname))


def _drawn(key: str, kind: str, entity: str, attempt: str) -> Column:
    """The surrogate of an entity at an attempt, in the form that all its spellings share.

    Plans show a digest of the key only.  Later attempts have longer names to choose from.
    """
    key = sha256(key.encode()).hexdigest()
    hashed = f"sha2(concat_ws('|', '{key}', {kind}, {entity}, {attempt}), 256)"
    byte = lambda i: f"cast(conv(substr({hashed}, {2 * i + 1}, 2), 16, 10) as int)"
    digits = f"translate(concat({hashed}, sha2({hashed}, 256)), 'abcdef', '271805')"
    letters = f"translate({hashed}, '0123456789', 'ghijklmnop')"
    local = f"length(split({entity}, '[^\\\\p{{L}}]')[0])"
    mail = f"concat(substr({letters}, 1, greatest(6, least({local}, 40))), '.', substr({digits}, 1, 4), '@', substr({letters}, 50, 6), '.example.', substring_index({entity}, '.', -1))"
    address = f"concat_ws('.', 1 + {byte(0)} % 223, {byte(1)}, {byte(2)}, {byte(3)})"
    token = f"substr(repeat({hashed}, 1 + cast(length({entity}) / 64 as int)), 1, length({entity}))"

    def given(script: str) -> str:
        names = f"if({entity} like 'f %', array({', '.join(map(repr, GIVEN_NAMES[script, 'f']))}), array({', '.join(map(repr, GIVEN_NAMES[script, 'm']))}))"
        return f"concat({names}[{byte(0)} % 16]" + "".join(f", if({attempt} > {i}, concat('-', {names}[{byte(i + 1)} % 16]), '')" for i in range(6)) + ")"

    def surname(script: str) -> str:
        syllables = f"array({', '.join(map(repr, SYLLABLES[script]))})"
        return "concat(" + ", ".join(f"{syllables}[{byte(i)} % 16]" for i in range(1, 6)) + "".join(
            f", if({attempt} > {i}, {syllables}[{byte(i + 6)} % 16], '')" for i in range(6)) + ")"

    by_script = lambda name: f"if({entity} rlike '\\\\p{{IsCyrillic}}', {name('cyrillic')}, {name('latin')})"
    return F.expr(f"""case {kind} when 'mail' then {mail} when 'ip' then {address} when 'token' then {token}
        when 'number' then substr({digits}, 1, length({entity})) when 'given' then {by_script(given)} else {by_script(surname)} end""")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate) for distinct (kind, entity) rows; no surrogate is given twice or is a real entity."""
    todo, done, attempt = cut_lineage(entities.distinct()), None, 0
    real = todo.select("kind", F.col("entity").alias("surrogate"))
    while True:
        drawn = todo.withColumn("attempt", F.lit(attempt)).withColumn("surrogate", _drawn(key, "kind", "entity", "attempt"))
        taken = real if done is None else real.unionAll(done.select("kind", "surrogate"))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("entity")) == 1
        free = cut_lineage(drawn.withColumn("first", first).join(taken.withColumn("taken", F.lit(True)).distinct(), ["kind", "surrogate"], "left")
                           .select("kind", "entity", "surrogate", (F.col("first") & F.col("taken").isNull()).alias("free")))
        given = free.where("free").drop("free")
        done = given if done is None else done.unionAll(given)
        todo, attempt = free.where("not free").select("kind", "entity"), attempt + 1
        if todo.isEmpty():
            return done


def _spelled(kind: str, word: str, surrogate: str) -> Column:
    """The surrogate in a word's spelling: digits go to the places of digits; capitals stay."""
    digit = f"substr({surrogate}, length(regexp_replace(substr({word}, 1, i), '[^0-9]', '')), 1)"
    number = f"array_join(transform(sequence(1, length({word})), i -> if(substr({word}, i, 1) between '0' and '9', {digit}, substr({word}, i, 1))), '')"
    capitals = f"{word} = upper({word}) and {word} != lower({word})"
    return F.expr(f"case when {kind} = 'number' then {number} when {capitals} then upper({surrogate}) "
                  f"when {kind} = 'surname' then initcap({surrogate}) else {surrogate} end")


def _bare_names_replaced(part: Column, names: Column) -> Column:
    """(text, n): a stretch of text with known surnames, and known given names before them, replaced, and how many surnames that were.

    ``names`` has one map for each role, from a word in lower case to its surrogate.
    """
    words, between = F.regexp_extract_all(part, F.lit(_CAPITALISED), F.lit(0)), F.split(part, _CAPITALISED, -1)

    surname = lambda word: names["surname"][F.lower(word)]

    def swapped(space: Column, i: Column) -> Column:
        word = F.get(words, i)
        before_surname = surname(F.get(words, i + 1)).isNotNull() & (F.get(between, i + 1) == " ")
        swap = F.coalesce(F.when(before_surname, names["given"][F.lower(word)]), surname(word))
        return F.concat(space, F.coalesce(F.when(word == F.upper(word), F.upper(swap)).otherwise(swap), word, F.lit("")))

    known = F.size(F.filter(words, lambda word: surname(word).isNotNull()))
    return F.struct(F.array_join(F.transform(between, swapped), "").alias("text"), known.alias("n"))


def replace_entities(docs: DataFrame, key: str, text_column: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with surrogates in the text, and the name of a further column with the number of mentions replaced.

    The same ``key`` gives the same surrogates for the same entities.  Null and
    empty texts stay as they are, and all other columns are passed on.
    """
    prefix = "_"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix += "_"
    row, swaps, names, count, text = *(prefix + c for c in ("row", "swaps", "names", "replaced")), F.col(text_column)
    row_key = F.xxhash64(*[c for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))])
    pattern = F.lit(PATTERN)
    found = docs.where(text.rlike(_HINT)).select(row_key.alias("row"), F.explode(F.array_distinct(F.regexp_extract_all(text, pattern, F.lit(0)))).alias("mention"))
    found = cut_lineage(found.distinct())
    mentions = found.select("mention").distinct().select("mention", F.posexplode(_entities(F.col("mention"))).alias("at", "e")).select("mention", "at", "e.*")
    given = assign_surrogates(mentions.select("kind", "entity"), key)
    spelled = cut_lineage(mentions.join(given, ["kind", "entity"]).select(
        "mention", "at", "kind", F.lower("word").alias("word"), _spelled("kind", "word", "surrogate").alias("swap"),
        _spelled("kind", "lower(word)", "surrogate").alias("plain")))
    title = F.regexp_extract("mention", rf"^(?:{_TITLE})\.? ", 0)
    whole = spelled.groupBy("mention").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "swap")))["swap"], " ").alias("swap"))
    whole = whole.withColumn("swap", F.concat(title, "swap"))
    # A word can be the given name of a man and of a woman in one document; without a title it then stands for one of them.
    words = found.join(spelled.where("kind in ('given', 'surname')"), "mention").groupBy("row", "kind", "word").agg(F.min("plain").alias("swap"))
    words_of = lambda kind: F.map_from_entries(F.collect_list(F.when(F.col("kind") == kind, F.struct("word", "swap")))).alias(kind)
    by_name = words.groupBy("row").agg(F.struct(words_of("given"), words_of("surname")).alias(names))
    by_row = found.join(whole, "mention").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("mention", "swap"))).alias(swaps))
    by_row = by_row.join(by_name, "row", "left")
    joined = docs.withColumn(row, row_key).join(by_row.withColumnRenamed("row", row), row, "left")
    parts, mention = prefix + "parts", prefix + "mentions"
    cut = (joined.withColumn(mention, F.when(F.col(swaps).isNotNull(), F.regexp_extract_all(text, pattern, F.lit(0))))
           .withColumn(parts, F.when(F.col(swaps).isNotNull(), F.split(text, PATTERN, -1))))
    plain = F.transform(parts, lambda part: F.struct(part.alias("text"), F.lit(0).alias("n")))
    named = F.transform(parts, lambda part: _bare_names_replaced(part, F.col(names)))
    cut = cut.withColumn(parts, F.when(F.col(names).isNull(), plain).otherwise(named))
    rebuilt = F.expr(f"array_join(transform({parts}, (part, i) -> concat(part.text, coalesce({swaps}[get({mention}, i)], ''))), '')")
    n = F.coalesce(F.array_size(mention) + F.aggregate(F.col(parts)["n"], F.lit(0), lambda a, b: a + b), F.lit(0))
    return cut.withColumn(text_column, F.coalesce(rebuilt, text)).withColumn(count, n).select(*docs.columns, count), count
