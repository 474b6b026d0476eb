"""Rule data of the restaurant domain: corrections, dictionaries and spellings.

These values define the cleaned and integrated tables; changing one changes results.
"""

from __future__ import annotations

# District corrections on platform A listings: exact, case-sensitive renames; a None
# target removes the row.
PRIMARY_DISTRICT_CORRECTIONS = {
    'quận bình chánh': 'huyện bình chánh',
    'quận hóc môn': 'huyện hóc môn',
    'quận nhà bè': 'huyện nhà bè',
    'quận hoài đức': 'huyện hoài đức',
    'quận gia lâm': 'huyện gia lâm',
    'quận thanh trì': 'huyện thanh trì',
    'quận từ liêm': 'quận nam từ liêm',
    'quận tân quý': None,
    'quận dương nội': None,
    'Quận Hà Nội': None,
}

# Fixed district dictionary (38 names, ids 1..41 without 20, 37 and 39).
DISTRICT_IDS = {
    'quận 1': 2, 'quận 2': 6, 'quận 3': 7, 'quận 4': 8, 'quận 5': 9, 'quận 6': 10,
    'quận 7': 11, 'quận 8': 12, 'quận 9': 13, 'quận 10': 3, 'quận 11': 4, 'quận 12': 5,
    'quận bình thạnh': 16, 'quận gò vấp': 22, 'quận phú nhuận': 32, 'quận tân bình': 35,
    'quận tân phú': 36, 'quận bình tân': 17, 'thành phố thủ đức': 41, 'huyện bình chánh': 15,
    'huyện hóc môn': 28, 'huyện nhà bè': 31,
    'quận ba đình': 14, 'quận hoàng mai': 26, 'quận hai bà trưng': 23, 'quận đống đa': 40,
    'quận hoàn kiếm': 25, 'quận cầu giấy': 19, 'quận tây hồ': 38, 'quận long biên': 29,
    'quận thanh xuân': 34, 'quận hà đông': 27, 'quận bắc từ liêm': 18, 'quận nam từ liêm': 30,
    'huyện gia lâm': 21, 'huyện hoài đức': 24, 'huyện thanh trì': 33, 'huyện thạch thất': 1,
}

# Districts of the two big cities; any other district belongs to OTHER_CITY.
HCM_DISTRICTS = [
    'quận 1', 'quận 2', 'quận 3', 'quận 4', 'quận 5', 'quận 6', 'quận 7', 'quận 8', 'quận 9',
    'quận 10', 'quận 11', 'quận 12', 'quận bình thạnh', 'quận gò vấp', 'quận phú nhuận',
    'quận tân bình', 'quận tân phú', 'quận bình tân', 'thành phố thủ đức',
    'huyện bình chánh', 'huyện hóc môn', 'huyện nhà bè',
]
HANOI_DISTRICTS = [
    'quận ba đình', 'quận hoàng mai', 'quận hai bà trưng', 'quận đống đa', 'quận hoàn kiếm',
    'quận cầu giấy', 'quận tây hồ', 'quận long biên', 'quận thanh xuân', 'quận hà đông',
    'quận bắc từ liêm', 'quận nam từ liêm', 'huyện hoài đức', 'huyện thanh trì',
    'huyện gia lâm', 'huyện thạch thất',
]
HCM_LONG_NAME = 'TP. Hồ Chí Minh'
HANOI = 'Hà Nội'
OTHER_CITY = 'Khác'

# Foreign places removed from platform B listings (matched untrimmed, case-sensitive).
FOREIGN_PLACES = [
    'Preah Sihanouk', 'Singapore', 'Bangkok', 'Bali', 'Jakarta',
    'Western Australia', 'Phnom Penh', 'Selangor', 'New South Wales',
    'Yangon', 'Siem Reap', 'Victoria', 'Kuala Lumpur', 'California',
    'Manila', 'Kampot', 'Chon Buri', 'New York', 'Hong Kong City',
]

# City spellings on platform B (after trimming), case-sensitive.
HCM = 'TP. HCM'
CITY_ALIASES = {
    'TP. HCM': 'TP. HCM', 'Hồ Chí Minh': 'TP. HCM', 'HCM': 'TP. HCM', 'TP.HCM': 'TP. HCM',
    'Tp. Hồ Chí Minh': 'TP. HCM',
    'Hà Nội': 'Hà Nội', 'HN': 'Hà Nội', 'Ha Noi': 'Hà Nội',
}
UNKNOWN = 'Unknown'
# Cities with pinned ids on platform B; other names are numbered after them.
PINNED_CITIES = [HCM, HANOI]

# District spellings on platform B (after trimming and lower-casing).
DISTRICT_ALIASES = {
    # TP. HCM
    'quận 1': 'quận 1', 'q.1': 'quận 1', 'q. 1': 'quận 1',
    'quận 2': 'quận 2', 'q.2': 'quận 2', 'q. 2': 'quận 2',
    'quận 3': 'quận 3', 'q.3': 'quận 3', 'q. 3': 'quận 3',
    'quận 4': 'quận 4', 'q.4': 'quận 4', 'q. 4': 'quận 4',
    'quận 5': 'quận 5', 'q.5': 'quận 5', 'q. 5': 'quận 5',
    'quận 6': 'quận 6', 'q.6': 'quận 6', 'q. 6': 'quận 6',
    'quận 7': 'quận 7', 'q.7': 'quận 7', 'q. 7': 'quận 7',
    'quận 8': 'quận 8', 'q.8': 'quận 8', 'q. 8': 'quận 8',
    'quận 9': 'quận 9', 'q.9': 'quận 9', 'q. 9': 'quận 9',
    'quận 10': 'quận 10', 'q.10': 'quận 10', 'q. 10': 'quận 10',
    'quận 11': 'quận 11', 'q.11': 'quận 11', 'q. 11': 'quận 11',
    'quận 12': 'quận 12', 'q.12': 'quận 12', 'q. 12': 'quận 12',
    'quận bình thạnh': 'quận bình thạnh', 'q. bình thạnh': 'quận bình thạnh',
    'quận tân bình': 'quận tân bình', 'q. tân bình': 'quận tân bình',
    'quận tân phú': 'quận tân phú', 'q. tân phú': 'quận tân phú',
    'quận gò vấp': 'quận gò vấp', 'q. gò vấp': 'quận gò vấp',
    'quận phú nhuận': 'quận phú nhuận', 'q. phú nhuận': 'quận phú nhuận',
    'quận bình tân': 'quận bình tân', 'q. bình tân': 'quận bình tân',
    'thủ đức': 'thành phố thủ đức', 'tp. thủ đức': 'thành phố thủ đức',
    'huyện nhà bè': 'huyện nhà bè', 'h. nhà bè': 'huyện nhà bè',
    'huyện bình chánh': 'huyện bình chánh', 'h. bình chánh': 'huyện bình chánh',
    'huyện hóc môn': 'huyện hóc môn', 'h. hóc môn': 'huyện hóc môn',
    'huyện củ chi': 'huyện củ chi', 'h. củ chi': 'huyện củ chi',
    # Hà Nội
    'quận ba đình': 'quận ba đình', 'q. ba đình': 'quận ba đình',
    'quận hoàn kiếm': 'quận hoàn kiếm', 'q. hoàn kiếm': 'quận hoàn kiếm',
    'quận tây hồ': 'quận tây hồ', 'q. tây hồ': 'quận tây hồ',
    'quận long biên': 'quận long biên', 'q. long biên': 'quận long biên',
    'quận cầu giấy': 'quận cầu giấy', 'q. cầu giấy': 'quận cầu giấy',
    'quận đống đa': 'quận đống đa', 'q. đống đa': 'quận đống đa',
    'quận hai bà trưng': 'quận hai bà trưng', 'q. hai bà trưng': 'quận hai bà trưng',
    'quận hoàng mai': 'quận hoàng mai', 'q. hoàng mai': 'quận hoàng mai',
    'quận thanh xuân': 'quận thanh xuân', 'q. thanh xuân': 'quận thanh xuân',
    'huyện thạch thất': 'huyện thạch thất', 'h. thạch thất': 'huyện thạch thất',
    'huyện gia lâm': 'huyện gia lâm', 'h. gia lâm': 'huyện gia lâm',
    'huyện hoài đức': 'huyện hoài đức', 'h. hoài đức': 'huyện hoài đức',
    'huyện thanh trì': 'huyện thanh trì', 'h. thanh trì': 'huyện thanh trì',
    'quận bắc từ liêm': 'quận bắc từ liêm', 'q. bắc từ liêm': 'quận bắc từ liêm',
    'quận nam từ liêm': 'quận nam từ liêm', 'q. nam từ liêm': 'quận nam từ liêm',
    'quận hà đông': 'quận hà đông', 'q. hà đông': 'quận hà đông',
}

# First id given to platform B district names missing from DISTRICT_IDS.
FIRST_NEW_DISTRICT_ID = max(DISTRICT_IDS.values()) + 1

# Dimensions of the integrated model.
CITY_ROWS = [(1, HCM), (2, HANOI)]
PLATFORM_ROWS = [(1, 'befood'), (2, 'foody')]
PRIMARY_PLATFORM_CODE = 1
SECONDARY_PLATFORM_CODE = 2

# Id prefixes: restaurants/dishes, reviews and users of each platform.
PRIMARY_PREFIX = 'B_'
SECONDARY_PREFIX = 'F_'
PRIMARY_REVIEW_PREFIX = 'BR_'
SECONDARY_REVIEW_PREFIX = 'FR_'
PRIMARY_USER_PREFIX = 'BU_'
SECONDARY_USER_PREFIX = 'FU_'

# Food-type member standing for "no category", and the id it is merged into.
UNKNOWN_FOOD_TYPE_ID = 0
DEFAULT_FOOD_TYPE_ID = 1

# Primary keys of the integrated tables.
PRIMARY_KEYS = {
    'City': 'city_id',
    'Platform': 'platform_id',
    'Food_type': 'food_type_id',
    'District': 'district_id',
    'Restaurant': 'restaurant_id',
    'Dish': 'dish_id',
    'Review': 'rating_id',
    'User': 'user_id',
    'Temp': 'unique_id',
}
