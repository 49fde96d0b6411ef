"""Questions, answer choices and keyword list definitions for the food questionnaire.

A respondent describes one food in eight answers: a rating (q1), the number of ingredients (q2),
when it is eaten (q3), a fair price (q4), a movie (q5), a drink (q6), who it reminds them of (q7)
and how much hot sauce they add (q8). The label identifies the food.
"""

QUESTIONS = ("q1", "q2", "q3", "q4", "q5", "q6", "q7", "q8")

# Columns of a CSV export, in positional order.
EXPORT_COLUMNS = ("id", *QUESTIONS, "label")

# Class labels, in the order used by saved models and logged logits.
FOODS = ("Pizza", "Shawarma", "Sushi")

# Checkbox options for q3 and q7.
SETTINGS = (
    "Week day lunch",
    "Week day dinner",
    "Weekend lunch",
    "Weekend dinner",
    "At a party",
    "Late night snack",
)
PEOPLE = ("Parents", "Siblings", "Strangers", "Teachers", "Friends")

# Options for q8, ordered from level 0 to level 4.
HOT_SAUCE_LEVELS = (
    "None",
    "A little (mild)",
    "A moderate amount (medium)",
    "A lot (hot)",
    "I will have some of this food item with my hot sauce",
)

# Phrases indicating that a q2 answer is a bound rather than an exact count.
LOWER_BOUND_PHRASES = ("+", "at least", "or more", "minimum", "more than")
UPPER_BOUND_PHRASES = (
    "at most",
    "or less",
    "or fewer",
    "fewer than",
    "less than",
    "maximum",
)

# The question each keyword list is matched against.
DICTIONARY_QUESTIONS = {"ingredient": "q2", "movie": "q5", "drink": "q6"}

# Workbook sheet name and column header for each keyword list.
DICTIONARY_SHEETS = {
    "ingredient": ("Q2 Ingredients named", "Ingredient"),
    "movie": ("Q5 Movie", "Keyword"),
    "drink": ("Q6 Drink", "Drink"),
}

# Questions whose answers are names and are lowercased for comparison.
CASE_INSENSITIVE_QUESTIONS = ("q5", "q6")
