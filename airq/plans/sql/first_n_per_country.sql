-- needs: latest_pages, page_results, location_results, resolve_countries, europe_ranked_stations
-- The first 50 qualifying official stations per European country with their rank.
SELECT country_code, rank, location_id FROM europe_ranked_stations
