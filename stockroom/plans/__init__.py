"""Jobs that read the tabs from a folder and return, write or publish report tables."""
