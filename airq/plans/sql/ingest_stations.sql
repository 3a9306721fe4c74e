-- needs: latest_pages, page_results, location_results, resolve_countries, europe_ranked_stations
-- Station table of the European download.
SELECT location_id, coalesce(station_name, '') AS station_name, city, country_code, country_name, latitude, longitude
FROM europe_ranked_stations
