"""Generic DataFrame transformations with no sales or shop floor business logic."""
