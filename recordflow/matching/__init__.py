"""Entity resolution for titles and customer cards with spelling variations."""
