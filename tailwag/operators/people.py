"""Profiles of one person: record linkage over names and emails that differ by one edit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag.session import checkpoint_dir

#: From this number of profiles on, those that share an email key are told apart by parts of the name too.
CROWD = 64


def comparable(text: Column) -> Column:
    """Lower case, without white space at the ends and with single spaces inside; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " ")), F.lit(""))


def one_out(text: Column) -> Column:
    """Hashes of the text and of all that is left of it without one character.

    Two texts one edit apart share at least one of them.
    """
    less = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), less))


def halves(text: Column) -> Column:
    """Hashes of both halves, cut as for this length and as for one less; texts one edit apart share at least one."""
    def cut(length: Column) -> list[Column]:
        head = F.floor(length / 2).cast("int")
        tail = length - head
        return [F.xxhash64(length, F.lit("head"), F.substring(text, F.lit(1), head)),
                F.xxhash64(length, F.lit("tail"), F.substring(text, F.char_length(text) - tail + 1, tail))]

    return F.array(*cut(F.char_length(text)), *cut(F.char_length(text) - 1))


def sorted_join(rows: DataFrame) -> DataFrame:
    """Have ``rows`` joined by sorting both sides.

    Sizes are estimated from the files read, which knows nothing of exploded
    keys: Spark would collect and broadcast tables many times its limit.
    """
    return rows.hint("merge")


def alike(profiles: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Pairs (a, b) of ids in ``profiles`` (id, name, email) whose names and emails both differ by one edit at most.

    Profiles meet by what is left of their emails without one character.
    Where a crowd shares that, only those that also share half a name meet.
    """
    keyed = profiles.withColumn("key", F.explode(one_out(F.col("email")))).checkpoint()
    crowded = keyed.groupBy("key").count().where(F.col("count") >= crowd).select("key", F.lit(True).alias("crowded")).checkpoint()
    part = F.when(F.col("crowded"), halves(F.col("name"))).otherwise(F.array(F.lit(0).cast("long")))
    met = keyed.join(sorted_join(crowded), "key", "left").select("id", "name", "email", "key", F.explode(part).alias("part"))
    a, b = (met.select("key", "part", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "name", "email"))) for side in "ab")
    near = lambda column: F.levenshtein(f"{column}_a", f"{column}_b", 1) >= 0
    return a.join(sorted_join(b), ["key", "part"]).where((F.col("id_a") < F.col("id_b")) & near("email") & near("name")).select(
        F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every end of the links (a, b), the smallest end that it reaches: node, root.

    In each round a node takes the smallest root among its neighbours', and
    then that root's own.
    """
    both = links.union(links.select("b", "a")).toDF("node", "other").checkpoint()
    roots = both.groupBy("node").agg(F.min("other").alias("root")).select("node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        theirs = roots.select(F.col("node").alias("other"), F.col("root").alias("theirs"))
        least = both.join(sorted_join(theirs), "other").groupBy("node").agg(F.min("theirs").alias("theirs"))
        nearer = roots.join(sorted_join(least), "node").select("node", "root", F.least("root", "theirs").alias("next"))
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        after = nearer.join(sorted_join(jump), "next").select("node", "root", F.least("next", "beyond").alias("next")).checkpoint()
        roots = after.select("node", F.col("next").alias("root"))
        if after.where("root != next").isEmpty():
            return roots


def same_person(profiles: DataFrame) -> DataFrame:
    """Profiles (user_id, name, email) that match another one, directly or through others.

    Two profiles match if their names differ by one edit at most, and their
    emails too.  An edit adds, drops or replaces one character; case and
    extra white space don't count.  Profiles without a name or an email
    match nothing.  Returns user_id, person_id (the person's smallest
    user_id) and profiles (how many the person has).  Equal profiles are
    compared with others only once.
    """
    checkpoint_dir(profiles.sparkSession)
    known = profiles.select("user_id", comparable(F.col("name")).alias("name"), comparable(F.col("email")).alias("email")).where(
        "name is not null and email is not null").dropDuplicates(["user_id"]).checkpoint()
    distinct = known.groupBy("name", "email").agg(F.min("user_id").alias("id")).checkpoint()
    people = smallest_reachable(alike(distinct)).withColumnRenamed("node", "id")
    members = known.join(sorted_join(distinct), ["name", "email"]).join(sorted_join(people), "id", "left").select(
        "user_id", F.coalesce("root", "id").alias("person_id")).checkpoint()
    sizes = members.groupBy("person_id").agg(F.count("*").alias("profiles")).where("profiles > 1").checkpoint()
    return members.join(sorted_join(sizes), "person_id").select("user_id", "person_id", "profiles")
