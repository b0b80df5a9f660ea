"""Reading landed tables and topics; cleaning and quarantine of what arrives."""
