"""Support desk: parsing of login and performance exports, reports, join exports and table layouts."""
