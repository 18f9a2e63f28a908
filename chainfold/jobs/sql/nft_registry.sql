FROM collections
