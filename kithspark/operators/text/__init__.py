"""N-gram counts, the suggestion models built from them, and search bar autocomplete."""
