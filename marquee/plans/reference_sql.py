"""DuckDB statements that state what some queries return, used as test oracles.

Each statement sits in `sql/`, in a file named for what it computes, and
runs over the input tables registered as views under their own names.
Statements exist only where SQL can state the result exactly; sketch
estimates are stated as the exact counts they must equal on small data.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).resolve().parent / "sql"

# Query name -> file of its DuckDB statement.
SQL_FILES = {
    "decode_events": "decoded_events.sql",
    "unique_movies": "daily_distinct_movies.sql",
    "event_time": "bulk_rating_times.sql",
    "top_movies_from_ratings": "top_movies_from_ratings.sql",
    "parse_rating_lines": "accepted_rating_lines.sql",
    "reject_bad_ratings": "rejected_ratings.sql",
    "reject_bad_movies": "rejected_movies.sql",
    "daily_movie_stats": "daily_movie_stats.sql",
    "title_index": "first_titles.sql",
    "cap_users": "capped_typed_ratings.sql",
    "monthly_training_input": "monthly_training_rows.sql",
    "explode_history": "history_entries.sql",
    "add_new_movies": "catalog_with_new_movies.sql",
    "insert_records": "catalog_with_appended_records.sql",
    "replace_by_key": "catalog_with_replaced_records.sql",
    "merge_movie_stats": "catalog_with_stream_stats.sql",
    "lookup_movie": "movie_lookups.sql",
    "lookup_user": "user_lookups.sql",
    "candidate_movies": "recommendable_movies.sql",
    "genre_label": "genre_labels.sql",
    "history_tokens": "history_tokens.sql",
    "daily_user_history": "daily_user_pairs.sql",
    "scan_catalog": "catalog_scan.sql",
    "scan_profiles": "profile_scan.sql",
    "merge_user_history": "profiles_with_stream_pairs.sql",
    "hydrate_recommendations": "hydrated_stored_lists.sql",
    "parse_genres": "parsed_genres.sql",
    "project_movies": "projected_movies.sql",
    "parse_movie_lines": "parsed_movie_lines.sql",
    "encode_events": "rating_line_events.sql",
    "document_json": "catalog_documents.sql",
    "genre_trends": "genre_trends.sql",
    "recommend_coverage": "recommend_coverage.sql",
    "recommendation_uptake": "recommendation_uptake.sql",
    "ignored_corrections": "ignored_corrections.sql",
    "similar_movies": "similar_movies.sql",
    "user_retention": "user_retention.sql",
    "current_ratings": "current_ratings.sql",
}


def sql_for(name: str) -> str:
    return (_SQL_DIR / SQL_FILES[name]).read_text()


def all_sql() -> dict:
    return {name: sql_for(name) for name in SQL_FILES}
