SELECT row_id,
    list_transform(
        ['Week day lunch', 'Week day dinner', 'Weekend lunch', 'Weekend dinner', 'At a party', 'Late night snack'],
        lambda box: if(contains(q3, box), 1, 0)
    ) AS setting_flags,
    list_transform(
        ['Parents', 'Siblings', 'Strangers', 'Teachers', 'Friends'], lambda box: if(contains(q7, box), 1, 0)
    ) AS people_flags
FROM responses
