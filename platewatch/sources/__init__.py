"""Data sources and sinks: tables, CSV exports, the feed service and geocoders."""
