"""Runnable jobs: each takes a SparkSession and the folder holding the stored
tables (``<root>/<table>.parquet``) and returns the job's result DataFrame.

Jobs whose purpose includes persisting a table (tagging, building the
publication table, merging area changes, ingesting the dump) write it to
a new folder below ``spark.checkpoint.dir`` and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubflow.config import new_table_path
from pubflow.functions.areas import Taxonomy
from pubflow.plans import approx, areas, authors, catalog, collaboration, decades, graph, ingest, report, topics, updates
from pubflow.plans.papers import authorships as _authorships
from pubflow.sources.tables import Catalog


def _tables(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


def _tax(c: Catalog) -> Taxonomy:
    return Taxonomy.of(c.venue_areas)


# Catalogue -----------------------------------------------------------------

def publication_counts(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return catalog.publication_counts(c.articles, c.inproceedings)


def venue_counts(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return catalog.venue_counts(c.articles, c.inproceedings)


def papers_per_year(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return catalog.papers_per_year(c.articles, c.inproceedings)


def dated_papers_since(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return catalog.dated_papers_since(c.articles, c.inproceedings)


def normalize_years(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return catalog.normalize_years(c.articles, c.inproceedings)


def clean_author_lists(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return catalog.clean_author_lists(c.articles, c.inproceedings)


def publication_quality(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return catalog.publication_quality(c.articles, c.inproceedings)


def duplicate_pubkeys(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return catalog.duplicate_pubkeys(c.articles, c.inproceedings)


def build_publications(spark: SparkSession, root: str) -> DataFrame:
    """Write the publication table (partitioned by kind) and its quarantine; return the table."""
    c = _tables(spark, root)
    table = new_table_path(spark, "publications")
    quarantine = new_table_path(spark, "publications_quarantine")
    catalog.write_publications(c.articles, c.inproceedings, table, quarantine)
    return catalog.read_publications(spark, table)


def authorships(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return _authorships(c.articles, c.inproceedings)


# Areas ---------------------------------------------------------------------

def assign_area(spark: SparkSession, root: str) -> DataFrame:
    """Write the tagged conference table to a new folder and return it."""
    c = _tables(spark, root)
    path = areas.write_tagged(c.inproceedings, _tax(c), new_table_path(spark, "inproc_tagged"))
    return spark.read.parquet(path).select(*areas.INPROC_COLUMNS)


def papers_per_area(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.papers_per_area(c.inproceedings, _tax(c))


def venue_in_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.venue_in_taxonomy(c.inproceedings, _tax(c))


def venue_not_in_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.venue_not_in_taxonomy(c.inproceedings, _tax(c))


def area_papers(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.area_papers(c.inproceedings, _tax(c))


def area_tag_changes(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.area_tag_changes(c.inproceedings, _tax(c))


def area_trend_per_decade(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.area_trend_per_decade(c.inproceedings, _tax(c))


def author_decade_areas(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.author_decade_areas(c.inproceedings, _tax(c))


def author_area_decade_counts(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.author_area_decade_counts(c.inproceedings, _tax(c))


def authors_by_area_count(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.authors_by_area_count(c.inproceedings, _tax(c))


def authors_in_two_areas(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.authors_in_n_areas(c.inproceedings, _tax(c), 2)


def area_overlap(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.area_overlap(c.inproceedings, _tax(c))


def top_authors_in_area(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.top_authors_in_area(c.inproceedings, _tax(c))


def top_authors_per_area(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.top_authors_per_area(c.inproceedings, _tax(c))


# Authors -------------------------------------------------------------------

def author_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return authors.author_kind_counts(c.articles, c.inproceedings)


def journal_leaning_authors(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return authors.journal_leaning_authors(c.articles, c.inproceedings)


def cohort_totals(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return authors.cohort_totals(c.articles, c.inproceedings, _tax(c))


def top_cohort_authors(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return authors.top_cohort_authors(c.articles, c.inproceedings, _tax(c))


def author_census(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return authors.author_census(c.articles, c.inproceedings)


def top_authors_per_decade(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return authors.top_authors_per_decade(c.articles, c.inproceedings)


def author_name_variants(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return authors.author_name_variants(c.articles, c.inproceedings)


# Decades -------------------------------------------------------------------

def papers_per_decade(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return decades.papers_per_decade(c.articles, c.inproceedings)


def papers_per_decade_all(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return decades.papers_per_decade_all(c.articles, c.inproceedings)


def team_size_per_decade(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return decades.team_size_per_decade(c.articles, c.inproceedings)


# Collaboration -------------------------------------------------------------

def coauthor_pairs(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return collaboration.coauthor_pairs(c.articles, c.inproceedings)


def collaborator_counts(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return collaboration.collaborator_counts(c.articles, c.inproceedings)


def collaborator_histogram(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return collaboration.collaborator_histogram(c.articles, c.inproceedings)


def avg_collaborators(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return collaboration.avg_collaborators(c.articles, c.inproceedings, _tax(c))


def avg_collaborators_all(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return collaboration.avg_collaborators_all(c.articles, c.inproceedings, _tax(c))


def area_members_per_decade(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return collaboration.area_members_per_decade(c.articles, c.inproceedings, _tax(c))


def most_connected_authors(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return collaboration.most_connected_authors(c.articles, c.inproceedings)


def top_coauthor_pairs(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return collaboration.top_coauthor_pairs(c.articles, c.inproceedings)


def author_profiles(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return collaboration.author_profiles(c.articles, c.inproceedings)


# Area change log -----------------------------------------------------------

def latest_area_changes(spark: SparkSession, root: str) -> DataFrame:
    return updates.latest_area_changes(_tables(spark, root).area_updates)


def late_area_updates(spark: SparkSession, root: str) -> DataFrame:
    return updates.late_area_updates(_tables(spark, root).area_updates)


def rejected_area_updates(spark: SparkSession, root: str) -> DataFrame:
    return updates.rejected_area_updates(_tables(spark, root).area_updates)


def unmatched_area_updates(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return updates.unmatched_area_updates(c.area_updates, c.inproceedings, c.articles)


def curator_activity(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return updates.curator_activity(c.area_updates, c.inproceedings)


def apply_area_updates(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged conference table (plus quarantine and unknown-key report) and return it."""
    c = _tables(spark, root)
    path = updates.write_area_updates(
        c.inproceedings, _tax(c), c.area_updates, c.articles,
        new_table_path(spark, "inproc_updated"),
        new_table_path(spark, "area_updates_quarantine"),
        new_table_path(spark, "area_updates_unmatched"),
    )
    return spark.read.parquet(path).select(*areas.INPROC_COLUMNS)


# Dump ingest ---------------------------------------------------------------

def xml_record_scan(spark: SparkSession, root: str) -> DataFrame:
    return ingest.xml_record_scan(_tables(spark, root).dump_lines)


def xml_entity_decode(spark: SparkSession, root: str) -> DataFrame:
    return ingest.xml_entity_decode(_tables(spark, root).dump_lines)


def xml_field_extract(spark: SparkSession, root: str) -> DataFrame:
    return ingest.xml_field_extract(_tables(spark, root).dump_lines)


def ingest_dump(spark: SparkSession, root: str) -> DataFrame:
    """Write the publication table (by kind) and the quarantine from the dump; return the table."""
    table = new_table_path(spark, "dump_publications")
    ingest.write_ingest(
        _tables(spark, root).dump_lines, table,
        new_table_path(spark, "dump_quarantine"), new_table_path(spark, "dump_staging"),
    )
    return catalog.read_publications(spark, table)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_rejects(_tables(spark, root).dump_lines)


def ingest_record_audit(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_record_audit(_tables(spark, root).dump_lines)


def title_markup_prefix(spark: SparkSession, root: str) -> DataFrame:
    return ingest.title_markup_prefix(_tables(spark, root).dump_lines)


def dump_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.dump_kind_counts(_tables(spark, root).dump_lines)


# Graph, approximate summaries, report --------------------------------------

def coauthor_components(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return graph.coauthor_components(c.articles, c.inproceedings)


def collaboration_distance(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return graph.collaboration_distance(c.articles, c.inproceedings)


def approx_distinct_authors_per_decade(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return approx.approx_distinct_authors_per_decade(c.articles, c.inproceedings)


def approx_top_authors(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return approx.approx_top_authors(c.articles, c.inproceedings)


def approx_collaborator_quantiles(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return approx.approx_collaborator_quantiles(c.articles, c.inproceedings)


def run_report(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return report.run_report(c.articles, c.inproceedings, _tax(c), new_table_path(spark, "report_tagged"))


def venue_growth(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return decades.venue_growth(c.articles, c.inproceedings)


def curator_delays(spark: SparkSession, root: str) -> DataFrame:
    return updates.curator_delays(_tables(spark, root).area_updates)


def venue_author_reach(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return decades.venue_author_reach(c.articles, c.inproceedings)


def author_careers(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return authors.author_careers(c.articles, c.inproceedings)


def coauthor_strength(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return collaboration.coauthor_strength(c.articles, c.inproceedings)


def area_shift(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return areas.area_shift(c.inproceedings, _tax(c))


def area_history(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return updates.area_history(c.inproceedings, _tax(c), c.area_updates)


def unify_author_names(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return authors.unify_author_names(c.articles, c.inproceedings)


def author_pagerank(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return graph.author_pagerank(c.articles, c.inproceedings)


def research_communities(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return graph.research_communities(c.articles, c.inproceedings)


def rising_title_words(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return topics.rising_title_words(c.articles, c.inproceedings)


def suggest_venue_areas(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return topics.suggest_venue_areas(c.inproceedings, _tax(c))


def predict_area(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root)
    return topics.predict_area(c.inproceedings, _tax(c))
