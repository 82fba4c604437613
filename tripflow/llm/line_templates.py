"""Drop lines whose template recurs across documents.

Lines are parsed with a fixed-depth tree, as in He et al., "Drain: An Online Log Parsing Approach
with Fixed Depth Tree" (2017): obviously variable tokens are masked, and the token count and leading
tokens select a leaf. Drain then merges a leaf's lines sequentially. This implementation votes on
each token position instead, so the result is independent of line order and no leaf is collected
into a single task. If some lines remain without a template, the leaf is split by token signature
and each subgroup votes again, so that unrelated lines cannot outvote a template. Only DataFrame
functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.filesystem import ScratchFolder, create_scratch_folder
from tripflow.llm.cluster import checkpoint_to_folder
from tripflow.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    lower_ascii,
    null_to_empty,
    make_struct,
    map_sliding_windows,
    with_lookup,
    words,
)
from tripflow.operators.frames import for_skewed_join

_WILDCARD = "<*>"
# Numbers, dates, ids, e-mail addresses, paths and links.
_VARIABLE_TOKEN_PATTERN = "[0-9@/]"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and thresholds for template mining.

    The first ``depth`` tokens select the leaf, which is the initial voting group. A token is
    constant at its position if it occurs there in at least ``min_documents`` documents and
    ``min_token_share`` of the group's documents; other tokens are variable fields. A line whose
    share of constant tokens is below ``similarity`` in all of its groups is its own template. A
    template is recurring if it appears in at least ``min_documents`` documents. A line longer than
    ``long_line_words`` words is unlikely to repeat by chance, so it counts as recurring once two
    documents contain it verbatim."""

    depth: int = 3
    min_documents: int = 5
    min_token_share: float = 0.2
    similarity: float = 0.7
    long_line_words: int = 50


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Jaccard similarity threshold and shingle size for near-duplicate detection."""

    threshold: float = 0.75
    shingle_words: int = 5


def drop_recurring_lines(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    count_column: str = "n_dropped_lines",
    spare_copies: NearDuplicateConfig | None = None,
) -> DataFrame:
    """Remove recurring lines from each row's ``text`` and record their count in ``count_column``.

    With ``keep_first``, the document with the lowest id (nulls first) keeps a template's lines, so
    that widely duplicated text is not removed from the corpus entirely. Blank lines and lines that
    repeat only within one document are kept. Text with no dropped lines, including null, is
    unchanged; text with all lines dropped becomes empty. Rows with the same id and text count as
    one document and get the same result; rows that share only the id are distinct documents.

    With ``spare_copies``, a line that recurs only under the long-line rule is kept in near
    duplicates of its first document, so that a later step can still detect and drop them whole.
    """
    with create_scratch_folder(documents.sparkSession) as folder:
        lines = _find_candidate_lines(documents, tree, folder)
        templates = _mine_templates(
            _find_candidate_forms(documents, lines, folder), tree, folder
        )
        lines = lines.join(templates, ["leaf", "form"], "left").select(
            "key",
            "line_no",
            "leaf",
            "exact",
            F.coalesce("template", "form").alias("template"),
        )
        lines = checkpoint_to_folder(lines, folder)
        common_lines = _find_recurring_lines(
            lines, "template", tree.min_documents, keep_first
        )
        long_lines = _find_recurring_lines(lines, "exact", 2, keep_first)
        long_lines = long_lines.filter(F.col("documents") < tree.min_documents)
        if spare_copies:
            common_lines, long_lines = checkpoint_to_folder(
                common_lines, folder
            ), checkpoint_to_folder(long_lines, folder)
            long_lines = _exclude_near_duplicates(
                long_lines,
                documents,
                _group_lines_to_drop(common_lines),
                spare_copies,
                folder,
            )
        lines_to_drop = checkpoint_to_folder(
            _group_lines_to_drop(common_lines.unionByName(long_lines))
        )

    def build_result(entry: Column) -> Column:
        count = F.coalesce(F.array_size(entry["dropped"]), F.lit(0)).cast("long")
        return F.struct(
            _remove_lines(entry["dropped"]).alias("text"), count.alias(count_column)
        )

    return with_lookup(documents, document_key(), lines_to_drop, build_result)


def _tokenize_and_mask(line: Column) -> Column:
    """Tokenize a line, masking variable tokens unless too few remain to distinguish data rows."""

    def mask_variables(tokens: Column) -> Column:
        n_fixed = F.size(
            F.filter(tokens, lambda token: ~token.rlike(_VARIABLE_TOKEN_PATTERN))
        )
        masked_tokens = F.transform(
            tokens,
            lambda token: F.when(
                token.rlike(_VARIABLE_TOKEN_PATTERN), _WILDCARD
            ).otherwise(token),
        )
        return F.when(3 * n_fixed >= F.size(tokens), masked_tokens).otherwise(tokens)

    return F.when(
        line.rlike(_VARIABLE_TOKEN_PATTERN), let(words(line), mask_variables)
    ).otherwise(words(line))


def _find_candidate_lines(
    documents: DataFrame, tree: TemplateTree, folder: ScratchFolder
) -> DataFrame:
    """Return lines that might recur, as hashes of their ``leaf``, their masked ``form`` and, for
    long lines, their ``exact`` words."""

    def hash_line(tokens: Column) -> Column:
        leaf = F.xxhash64(F.size(tokens), F.slice(tokens, 1, tree.depth))
        is_masked = F.array_contains(tokens, _WILDCARD)
        raw_tokens = F.when(is_masked, words(F.col("line"))).otherwise(tokens)
        exact_hash = F.when(
            F.size(tokens) > tree.long_line_words, F.xxhash64(raw_tokens)
        )
        return make_struct(leaf=leaf, form=F.xxhash64(tokens), exact=exact_hash)

    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = checkpoint_to_folder(
        documents.select(
            document_key().alias("key"), null_to_empty("text").alias("text")
        )
        .select("key", numbered_lines)
        .filter(F.col("line").rlike(WORD_PATTERN))
        .select(
            "key",
            "line_no",
            let(_tokenize_and_mask(F.col("line")), hash_line).alias("parsed"),
        )
        .select("key", "line_no", "parsed.*"),
        folder,
    )
    is_frequent = F.count("*") >= tree.min_documents
    leaves = (
        lines.groupBy("leaf")
        .agg(
            (is_frequent | (F.count("exact") > 1)).alias("wanted"),
            (is_frequent & (F.min("form") != F.max("form"))).alias("varied"),
        )
        .filter("wanted")
    )
    return checkpoint_to_folder(
        lines.join(for_skewed_join(leaves.drop("wanted")), "leaf"), folder
    )


def _find_candidate_forms(
    documents: DataFrame, lines: DataFrame, folder: ScratchFolder
) -> DataFrame:
    """Return each form that shares its leaf with another, with its ``tokens`` (read from one
    occurrence) and the number of ``documents`` that contain it."""
    forms = (
        lines.filter("varied")
        .groupBy("leaf", "form")
        .agg(
            F.count_distinct("key").alias("documents"),
            F.min(F.struct("key", "line_no")).alias("place"),
        )
    )
    forms_by_document = forms.groupBy("place.key").agg(
        F.collect_list(F.struct("leaf", "form", "documents", "place.line_no")).alias(
            "forms"
        )
    )

    def with_tokens(text_lines: Column) -> Column:
        return F.transform(
            "forms",
            lambda form: form.withField(
                "tokens", _tokenize_and_mask(text_lines[form["line_no"]])
            ),
        )

    tokenized_forms = (
        documents.select(
            document_key().alias("key"), null_to_empty("text").alias("text")
        )
        .join(forms_by_document, "key")
        .select(F.inline(let(F.split("text", "\n"), with_tokens)))
    )
    return checkpoint_to_folder(
        tokenized_forms.drop("line_no").dropDuplicates(["leaf", "form"]), folder
    )


def _mine_templates(
    forms: DataFrame, tree: TemplateTree, folder: ScratchFolder
) -> DataFrame:
    """Assign each form the first voted ``template`` with enough document support, if any.

    Groups are split as long as one of their forms can still get a template. Assigned forms keep
    voting, so that a line whose variable field resembles another line's signature can join them.
    """
    form_keys = ["leaf", "form"]
    has_min_support = F.sum("documents") >= tree.min_documents
    active_forms = forms.withColumns(
        {"group": F.col("leaf"), "known": F.lit(None).cast("long")}
    )
    templates = active_forms.select(*form_keys, F.col("known").alias("template")).limit(
        0
    )
    while not active_forms.isEmpty():
        candidates = checkpoint_to_folder(
            _vote_on_templates(active_forms, tree), folder
        )
        support = candidates.groupBy("leaf", "template").agg(
            has_min_support.alias("recurs")
        )
        candidates = candidates.join(
            for_skewed_join(support.filter("recurs")), ["leaf", "template"], "left"
        )
        templates = templates.union(
            candidates.filter("recurs AND known IS NULL").select(*form_keys, "template")
        )
        is_undecided = (
            has_min_support & (F.count("*") > 1) & (F.count("recurs") < F.count("*"))
        )
        groups = (
            candidates.groupBy("group")
            .agg(is_undecided.alias("undecided"))
            .filter("undecided")
        )
        remaining_forms = candidates.join(for_skewed_join(groups), "group").select(
            *form_keys,
            "group",
            F.when(F.col("recurs"), F.col("template")).alias("known"),
        )
        active_forms = checkpoint_to_folder(
            forms.join(remaining_forms, form_keys), folder
        )
    return templates


def _vote_on_templates(forms: DataFrame, tree: TemplateTree) -> DataFrame:
    """Run one voting round. Each form that shares enough tokens with others gets a ``template``
    (a hash of its constant fields) if it is mostly constant, and its next ``group`` if a signature
    distinguishes it.

    A signature (the ``wording`` column) is a set of tokens that occur in exactly the same forms. A
    form is grouped by its longest signature that at least ``min_token_share`` of the group lacks,
    so groups shrink by at least that share.
    """
    field_keys = ["group", "position", "token"]
    form_columns = ["leaf", "form", "documents", "known", "length"]
    fields = forms.withColumn("length", F.size("tokens")).select(
        "group", *form_columns, F.posexplode("tokens").alias("position", "token")
    )
    group_totals = forms.groupBy("group").agg(F.sum("documents").alias("voters"))
    min_votes = F.greatest(tree.min_token_share * F.col("voters"), F.lit(1))
    frequent_tokens = (
        fields.groupBy(*field_keys)
        .agg(F.sum("documents").alias("votes"), F.bit_xor("form").alias("wording"))
        .filter(F.col("votes") >= tree.min_documents)
        .join(group_totals, "group")
        .withColumn("constant", F.col("votes") >= min_votes)
        .withColumn("divides", F.col("voters") - F.col("votes") >= min_votes)
    )

    def meets_similarity(width: Column) -> Column:
        return F.sum(width) / F.col("length") >= tree.similarity

    def if_constant(name: str) -> Column:
        return F.when(F.col("constant"), F.col(name))

    template = F.when(
        meets_similarity(if_constant("width")), F.bit_xor(if_constant("hash"))
    )
    longest_signature = F.max(
        F.when(F.col("divides"), F.struct("width", "votes", "earliness", "wording"))
    )
    return (
        fields.join(frequent_tokens, field_keys)
        .groupBy(*form_columns, "wording", "votes", "constant", "divides")
        .agg(
            F.count("*").alias("width"),
            (-F.min("position")).alias("earliness"),
            F.bit_xor(F.xxhash64("position", "token")).alias("hash"),
        )
        .groupBy(*form_columns)
        .agg(
            meets_similarity(F.col("width")).alias("possible"),
            F.coalesce("known", template).alias("template"),
            longest_signature["wording"].alias("group"),
        )
        .filter("possible")
        .drop("possible", "length")
    )


def _find_recurring_lines(
    lines: DataFrame, hash_column: str, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return lines whose ``hash_column`` value occurs in at least ``min_documents`` documents, with
    the document count (``documents``) and the lowest document key (``first_holder``).
    """
    hashed_lines = lines.select("key", "line_no", "leaf", hash_column).dropna(
        subset=hash_column
    )
    recurring_hashes = (
        hashed_lines.groupBy("leaf", hash_column)
        .agg(
            F.count_distinct("key").alias("documents"),
            F.min("key").alias("first_holder"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    recurring_lines = hashed_lines.join(
        for_skewed_join(recurring_hashes), ["leaf", hash_column]
    ).drop("leaf", hash_column)
    return (
        recurring_lines.filter("key != first_holder") if keep_first else recurring_lines
    )


def _exclude_near_duplicates(
    recurring_lines: DataFrame,
    documents: DataFrame,
    lines_to_drop: DataFrame,
    config: NearDuplicateConfig,
    folder: ScratchFolder,
) -> DataFrame:
    """Exclude recurring lines whose document is a near duplicate of ``first_holder``, comparing
    the texts after ``lines_to_drop`` are removed."""

    def hash_shingles(tokens: Column) -> Column:
        return F.array_distinct(
            map_sliding_windows(tokens, config.shingle_words, F.xxhash64)
        )

    pair_keys = ["key", "first_holder"]
    pairs = recurring_lines.select(*pair_keys).filter("key != first_holder").distinct()
    remaining_words = words(lower_ascii(_remove_lines(F.col("dropped"))))
    shingle_sets = checkpoint_to_folder(
        documents.select(document_key().alias("key"), "text")
        .join(
            pairs.select(F.explode(F.array(*pair_keys)).alias("key")),
            "key",
            "left_semi",
        )
        .dropDuplicates(["key"])
        .join(lines_to_drop, "key", "left")
        .select("key", let(remaining_words, hash_shingles).alias("own")),
        folder,
    )
    intersection = F.array_intersect("own", "first")
    union = F.array_union("own", "first")
    near_duplicates = (
        pairs.join(shingle_sets, "key")
        .join(shingle_sets.toDF("first_holder", "first"), "first_holder")
        .filter(F.size(intersection) >= config.threshold * F.size(union))
    )
    return recurring_lines.join(
        near_duplicates.select(*pair_keys), pair_keys, "left_anti"
    )


def _group_lines_to_drop(recurring_lines: DataFrame) -> DataFrame:
    return recurring_lines.groupBy("key").agg(F.collect_set("line_no").alias("dropped"))


def _remove_lines(dropped_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    cleaned_text = let(F.split("text", "\n"), join_remaining_lines)
    return F.when(dropped_indices.isNull(), F.col("text")).otherwise(cleaned_text)
