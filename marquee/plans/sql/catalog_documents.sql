-- Each catalog movie as a JSON document with the stored field names; null fields are left out.
WITH docs AS (
    SELECT movie_id,
           CAST(json_object(
               'idMovie', movie_id, 'titleMovie', title, 'originalTitleMovie', original_title,
               'overviewMovie', overview, 'homepageMovie', homepage, 'imdbIdMovie', imdb_id,
               'originalLanguageMovie', original_language, 'posterPathMovie', poster_path,
               'releaseDateMovie', release_date, 'taglineMovie', tagline, 'numValorations', rating_count,
               'sumValorations', rating_sum, 'avgValorations', rating_avg, 'genresMovie', genres) AS VARCHAR) AS full_doc
    FROM catalog_state
)
SELECT movie_id,
       regexp_replace(regexp_replace(full_doc, ',"[A-Za-z]+":null', '', 'g'), '\{"[A-Za-z]+":null,?', '{', 'g') AS doc
FROM docs
