"""Document fingerprints from spot signatures.

Common words (the, of, der, que ...) are evenly spread through prose and rare in menus and
boilerplate, so they serve as anchors: each signature is the chain of the next content words
after an anchor. Where no anchor follows within such a chain, as in tables, code and other
languages, every further content word starts a chain too, so each content word of a text is in
some signature. The set of a text's signatures is its fingerprint, and the Jaccard similarity of
two sets their likeness. To find all similar documents, the sets are partitioned by length,
since sets of very different lengths can't be similar, and compared only where one of their
first signatures agrees. Everything is built from DataFrame functions.

Defined results for odd input: null counts as empty. A text without content words has one
signature made of all its words, and one without words has none. Two empty fingerprints are
alike (1), an empty and another one aren't (0). Repeated rows are fingerprinted each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.llm.words import let, words

#: Common words of English, German, French and Spanish.
ANCHORS = tuple(
    """
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to
    was we were which will with you
    als am auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach nicht noch nur
    oder sich sie sind so um und von vor war wie wir zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas pour que qui sa se
    ses son sont sur un une vous
    al como con del el ella en era es esta este ha la las lo los más me mi no o para pero por que se si sin su sus un una y ya
    """.split()
)
CHAIN = 3


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The fingerprint of a text: its distinct signatures as sorted 32-bit hashes."""

    def common(word: Column) -> Column:
        return word.isin(*sorted(set(ANCHORS)))

    def of_words(found: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: ~common(F.get(found, i)))

        def chains(content: Column) -> Column:
            def starts(i: Column) -> Column:
                place = F.get(content, i)
                # With only content words this far back, the last anchor's chain has ended.
                unreached = place - F.get(content, i - chain) == chain
                return (place == 0) | common(F.get(found, place - 1)) | unreached

            spots = F.filter(F.sequence(F.lit(0), F.size(content) - 1), starts)
            hashes = F.transform(spots, lambda i: F.hash(*[F.get(found, F.get(content, i + k)) for k in range(chain)]))
            return F.when(F.size(content) > 0, hashes).otherwise(F.array(F.hash(found)))

        return F.when(F.size(found) > 0, let(places, chains)).otherwise(F.array().cast("array<int>"))

    return F.sort_array(F.array_distinct(let(words(text), of_words)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one string of hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, lambda h: F.hex(h)), " ")


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two fingerprints, 0 to 1."""

    def ratio(shared: Column) -> Column:
        either = F.size(one) + F.size(other) - shared
        return F.when(either == 0, 1.0).otherwise(shared / either)

    return let(F.size(F.array_intersect(one, other)), ratio)


def similar_documents(documents: DataFrame, at_least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """All similar documents of `documents` (doc_id, text), as two tables.

    The first gives each document the smallest doc_id with the same fingerprint (doc_id,
    class_id). The second lists the pairs of such classes with a likeness of `at_least` or more
    (class_id, other_id, likeness), each once. Documents with a null id are left out.
    """
    prints = documents.where("doc_id is not null").select("doc_id", signatures(F.col("text")).alias("spots"))
    classes = prints.groupBy("spots").agg(F.min("doc_id").alias("class_id"))
    members = prints.join(classes, "spots").select("doc_id", "class_id")
    size = F.size("spots")
    part = F.floor(F.log(size) / math.log(1 / at_least)).cast("int")
    first = F.slice("spots", F.lit(1), (size - F.ceil(size * at_least - 1e-9) + 1).cast("int"))
    sets = classes.where(size > 0).select("class_id", "spots", part.alias("part"), F.explode(first).alias("spot"))
    # A set meets those of its own part and of the part below, where the shorter partners are.
    longer = sets.select(F.col("class_id").alias("other_id"), F.col("spots").alias("other"), "spot", F.explode(F.array("part", F.col("part") - 1)).alias("part"))
    lengths_fit = F.least(F.size("spots"), F.size("other")) >= at_least * F.greatest(F.size("spots"), F.size("other")) - 1e-9
    ordered = F.struct(F.size("spots"), "class_id") < F.struct(F.size("other"), "other_id")
    pairs = (
        sets.join(longer, ["part", "spot"])
        .where(lengths_fit & ordered)
        .select("class_id", "other_id", likeness(F.col("spots"), F.col("other")).alias("likeness"))
        .where(F.col("likeness") >= at_least - 1e-12)
        .distinct()
    )
    return members, pairs
